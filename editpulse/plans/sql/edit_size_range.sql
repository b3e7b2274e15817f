SELECT to_timestamp(0) + to_microseconds(epoch_us(ts) // 10000000 * 10000000) AS window_start,
       to_timestamp(0) + to_microseconds(epoch_us(ts) // 10000000 * 10000000 + 10000000) AS window_end,
       channel, min(delta) AS min_delta, max(delta) AS max_delta
FROM (@EDITS@) GROUP BY 1, 2, 3
