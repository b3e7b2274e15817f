WITH ids AS (
  SELECT recv_id, channel,
         try_cast(nullif(regexp_extract(url, 'diff=([0-9]*)', 1), '') AS BIGINT) AS d,
         try_cast(nullif(regexp_extract(url, 'oldid=([0-9]*)', 1), '') AS BIGINT) AS o,
         try_cast(nullif(regexp_extract(url, 'rcid=([0-9]*)', 1), '') AS BIGINT) AS r
  FROM (@EDITS@))
SELECT DISTINCT recv_id, channel, coalesce(d, o) AS revision_id,
       CASE WHEN d IS NOT NULL THEN o END AS parent_revision_id, r AS rcid
FROM ids WHERE coalesce(d, o) IS NOT NULL
