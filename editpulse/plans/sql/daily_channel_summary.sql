WITH e AS (SELECT *, split_part(flags, ' ', 1) AS fs FROM (@EDITS@))
SELECT DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS date, channel,
       count(*) AS n, count(DISTINCT editor) AS n_editors,
       CAST(sum(delta) AS BIGINT) AS net_delta, CAST(sum(abs(delta)) AS BIGINT) AS abs_delta,
       count(*) FILTER (WHERE contains(fs, 'M')) AS n_minor,
       count(*) FILTER (WHERE contains(fs, 'B')) AS n_bot,
       count(*) FILTER (WHERE contains(fs, 'N')) AS n_new,
       count(*) FILTER (WHERE contains(fs, '!')) AS n_unpatrolled
FROM e GROUP BY 1, 2
