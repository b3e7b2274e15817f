WITH r AS (SELECT recv_id, max(ts) AS ts, any_value(line) AS line FROM feed_lines GROUP BY recv_id),
     m AS (SELECT *, max(ts) OVER (ORDER BY recv_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM r)
SELECT recv_id, ts, line, (epoch_us(mx) - epoch_us(ts)) // 1000 AS lateness_ms
FROM m WHERE epoch_us(mx) - epoch_us(ts) > 10000000
