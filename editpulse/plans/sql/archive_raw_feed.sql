SELECT recv_id, ts, line, DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS date
FROM feed_lines
