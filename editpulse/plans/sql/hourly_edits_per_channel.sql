SELECT to_timestamp(0) + to_microseconds(epoch_us(ts) // 3600000000 * 3600000000) AS window_start,
       to_timestamp(0) + to_microseconds(epoch_us(ts) // 3600000000 * 3600000000 + 3600000000) AS window_end,
       channel, count(*) AS n, count(DISTINCT editor) AS n_editors
FROM (@EDITS@) GROUP BY 1, 2, 3
