SELECT recv_id, ts, line FROM feed_lines WHERE contains(line, 'PRIV')
