SELECT to_timestamp(0) + to_microseconds((epoch_us(ts) // 1000000 - k) * 1000000) AS window_start,
       to_timestamp(0) + to_microseconds((epoch_us(ts) // 1000000 - k) * 1000000 + 10000000) AS window_end,
       count(*) AS n, CAST(sum(delta) AS BIGINT) AS net_delta, CAST(sum(abs(delta)) AS BIGINT) AS abs_delta
FROM (@EDITS@), range(10) t(k) GROUP BY 1, 2
