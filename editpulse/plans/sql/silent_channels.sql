WITH w AS (SELECT DISTINCT epoch_us(ts) // 10000000 AS w FROM (@EDITS@)),
     seen AS (SELECT DISTINCT epoch_us(ts) // 10000000 AS w, channel FROM (@EDITS@)),
     followed AS (SELECT DISTINCT channel FROM editions WHERE subscribed)
SELECT to_timestamp(0) + to_microseconds(w.w * 10000000) AS window_start,
       to_timestamp(0) + to_microseconds(w.w * 10000000 + 10000000) AS window_end, f.channel
FROM w, followed f
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.w = w.w AND s.channel = f.channel)
