WITH c AS (SELECT epoch_us(ts) // 3600000000 AS h, channel, count(*) AS n FROM (@EDITS@) GROUP BY 1, 2)
SELECT channel, to_timestamp(0) + to_microseconds(h * 3600000000) AS window_start,
       to_timestamp(0) + to_microseconds(h * 3600000000 + 3600000000) AS window_end, n,
       CAST(sum(n) OVER (PARTITION BY channel ORDER BY h ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_n
FROM c
