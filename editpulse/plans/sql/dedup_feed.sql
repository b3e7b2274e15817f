SELECT DISTINCT recv_id, ts, line FROM feed_lines
