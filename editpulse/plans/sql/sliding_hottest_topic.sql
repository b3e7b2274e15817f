WITH c AS (SELECT epoch_us(ts) // 1000000 - k AS w, channel, topic, count(*) AS n
           FROM (@EDITS@), range(10) t(k) GROUP BY 1, 2, 3),
     r AS (SELECT *, row_number() OVER (PARTITION BY w, channel ORDER BY n DESC, topic ASC) AS rk FROM c)
SELECT to_timestamp(0) + to_microseconds(w * 1000000) AS window_start,
       to_timestamp(0) + to_microseconds(w * 1000000 + 10000000) AS window_end, channel, topic, n
FROM r WHERE rk = 1
