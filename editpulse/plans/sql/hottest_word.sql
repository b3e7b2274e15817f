WITH words AS (SELECT epoch_us(ts) // 10000000 AS w, channel, unnest(string_split(topic, ' ')) AS word FROM (@EDITS@)),
     c AS (SELECT w, channel, word, count(*) AS n FROM words GROUP BY 1, 2, 3),
     r AS (SELECT *, row_number() OVER (PARTITION BY w, channel ORDER BY n DESC, word ASC) AS rk FROM c)
SELECT to_timestamp(0) + to_microseconds(w * 10000000) AS window_start,
       to_timestamp(0) + to_microseconds(w * 10000000 + 10000000) AS window_end, channel, word, n
FROM r WHERE rk = 1
