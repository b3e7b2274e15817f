WITH delivered AS (
  SELECT coalesce(try_cast(nullif(regexp_extract(url, 'diff=([0-9]*)', 1), '') AS BIGINT),
                         try_cast(nullif(regexp_extract(url, 'oldid=([0-9]*)', 1), '') AS BIGINT)) AS revision_id
  FROM (@EDITS@))
SELECT revision_id, channel, revised_at FROM revisions r
WHERE NOT EXISTS (SELECT 1 FROM delivered d WHERE d.revision_id = r.revision_id)
