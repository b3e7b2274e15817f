SELECT to_timestamp(0) + to_microseconds(epoch_us(ts) // 3600000000 * 3600000000) AS window_start,
       to_timestamp(0) + to_microseconds(epoch_us(ts) // 3600000000 * 3600000000 + 3600000000) AS window_end,
       channel, count(*) AS n, CAST(sum(delta) AS BIGINT) AS net_delta,
       CAST(sum(abs(delta)) AS BIGINT) AS abs_delta,
       CAST(sum(CASE WHEN delta > 0 THEN delta ELSE 0 END) AS BIGINT) AS added,
       CAST(sum(CASE WHEN delta < 0 THEN -delta ELSE 0 END) AS BIGINT) AS removed
FROM (@EDITS@) GROUP BY 1, 2, 3
