WITH ids AS (
  SELECT DISTINCT recv_id, ts,
         coalesce(try_cast(nullif(regexp_extract(url, 'diff=([0-9]*)', 1), '') AS BIGINT),
                         try_cast(nullif(regexp_extract(url, 'oldid=([0-9]*)', 1), '') AS BIGINT)) AS revision_id
  FROM (@EDITS@)),
timed AS (
  SELECT date_trunc('hour', ts) AS h, coalesce(relay, '') AS relay,
         floor((epoch_us(ts) - epoch_us(revised_at)) / 1000)::BIGINT AS delay
  FROM ids LEFT JOIN relay_receipts USING (recv_id) LEFT JOIN revisions USING (revision_id)
  WHERE revision_id IS NOT NULL)
SELECT h AS window_start, h + INTERVAL 1 HOUR AS window_end, relay, count(*) AS n, count(delay) AS n_timed,
       quantile_disc(delay, 0.5) AS median_ms, quantile_disc(delay, 0.95) AS p95_ms, max(delay) AS max_ms
FROM timed GROUP BY h, relay
