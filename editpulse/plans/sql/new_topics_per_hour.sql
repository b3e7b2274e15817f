WITH f AS (SELECT channel, topic, min(ts) AS ts FROM (@EDITS@) WHERE topic <> '' GROUP BY 1, 2)
SELECT to_timestamp(0) + to_microseconds(epoch_us(ts) // 3600000000 * 3600000000) AS window_start,
       to_timestamp(0) + to_microseconds(epoch_us(ts) // 3600000000 * 3600000000 + 3600000000) AS window_end,
       channel, count(*) AS n_new
FROM f GROUP BY 1, 2, 3
