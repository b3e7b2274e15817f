SELECT to_timestamp(0) + to_microseconds(epoch_us(ts) // 10000000 * 10000000) AS window_start,
       to_timestamp(0) + to_microseconds(epoch_us(ts) // 10000000 * 10000000 + 10000000) AS window_end,
       word, count(*) AS n
FROM (SELECT ts, unnest(string_split(line, ' ')) AS word FROM typed_lines)
GROUP BY 1, 2, 3
