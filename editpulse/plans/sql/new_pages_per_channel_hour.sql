SELECT to_timestamp(0) + to_microseconds(epoch_us(ts) // 3600000000 * 3600000000) AS window_start,
       to_timestamp(0) + to_microseconds(epoch_us(ts) // 3600000000 * 3600000000 + 3600000000) AS window_end,
       channel, count(*) AS n, CAST(sum(delta) AS BIGINT) AS bytes
FROM (@EDITS@) WHERE contains(split_part(flags, ' ', 1), 'N') GROUP BY 1, 2, 3
