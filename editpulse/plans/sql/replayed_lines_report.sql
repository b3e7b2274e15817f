SELECT recv_id, any_value(ts) AS ts, any_value(line) AS line, count(*) AS copies
FROM feed_lines GROUP BY recv_id HAVING count(*) > 1
