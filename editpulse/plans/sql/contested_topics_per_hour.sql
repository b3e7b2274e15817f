SELECT to_timestamp(0) + to_microseconds(epoch_us(ts) // 3600000000 * 3600000000) AS window_start,
       to_timestamp(0) + to_microseconds(epoch_us(ts) // 3600000000 * 3600000000 + 3600000000) AS window_end,
       channel, topic, count(*) AS n, count(DISTINCT editor) AS n_editors,
       CAST(sum(CASE WHEN delta > 0 THEN delta ELSE 0 END) AS BIGINT) AS added,
       CAST(sum(CASE WHEN delta < 0 THEN -delta ELSE 0 END) AS BIGINT) AS removed
FROM (@EDITS@) WHERE topic <> ''
GROUP BY 1, 2, 3, 4
HAVING count(DISTINCT editor) >= 3 AND sum(CASE WHEN delta > 0 THEN delta ELSE 0 END) > 0
   AND sum(CASE WHEN delta < 0 THEN -delta ELSE 0 END) > 0
