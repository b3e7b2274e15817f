SELECT to_timestamp(0) + to_microseconds((epoch_us(ts) // 10000000 - k) * 10000000) AS window_start,
       to_timestamp(0) + to_microseconds((epoch_us(ts) // 10000000 - k) * 10000000 + 30000000) AS window_end,
       channel, count(*) AS n
FROM (@EDITS@), range(3) t(k) GROUP BY 1, 2, 3
