WITH c AS (SELECT epoch_us(ts) // 10000000 AS w, channel, count(*) AS n FROM (@EDITS@) GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY w ORDER BY n DESC, channel ASC) AS rk FROM c)
SELECT to_timestamp(0) + to_microseconds(w * 10000000) AS window_start,
       to_timestamp(0) + to_microseconds(w * 10000000 + 10000000) AS window_end, channel, n
FROM r WHERE rk = 1
