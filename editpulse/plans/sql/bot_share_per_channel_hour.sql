SELECT to_timestamp(0) + to_microseconds(epoch_us(ts) // 3600000000 * 3600000000) AS window_start,
       to_timestamp(0) + to_microseconds(epoch_us(ts) // 3600000000 * 3600000000 + 3600000000) AS window_end,
       channel, count(*) AS n,
       count(*) FILTER (WHERE contains(split_part(flags, ' ', 1), 'B')) AS n_bot,
       count(*) FILTER (WHERE contains(split_part(flags, ' ', 1), 'B')) / count(*) AS bot_share
FROM (@EDITS@) GROUP BY 1, 2, 3
