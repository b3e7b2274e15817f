SELECT to_timestamp(0) + to_microseconds(epoch_us(ts) // 10000000 * 10000000) AS window_start,
       to_timestamp(0) + to_microseconds(epoch_us(ts) // 10000000 * 10000000 + 10000000) AS window_end,
       editor, CAST(sum(abs(delta)) AS BIGINT) AS chars, count(*) AS n_edits
FROM (@EDITS@) GROUP BY 1, 2, 3 HAVING sum(abs(delta)) > 100
