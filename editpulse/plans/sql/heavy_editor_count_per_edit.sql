SELECT to_timestamp(0) + to_microseconds(epoch_us(ts) // 10000000 * 10000000) AS window_start,
       to_timestamp(0) + to_microseconds(epoch_us(ts) // 10000000 * 10000000 + 10000000) AS window_end,
       count(DISTINCT editor) FILTER (WHERE abs(delta) > 100) AS n_editors
FROM (@EDITS@) GROUP BY 1, 2
