WITH c AS (SELECT epoch_us(ts) // 3600000000 AS h, channel, count(*) AS n FROM (@EDITS@) GROUP BY 1, 2)
SELECT to_timestamp(0) + to_microseconds(h * 3600000000) AS window_start,
       to_timestamp(0) + to_microseconds(h * 3600000000 + 3600000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY h ORDER BY n DESC, channel ASC) AS INTEGER) AS rank, channel, n
FROM c
