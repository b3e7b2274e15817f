SELECT DISTINCT f.recv_id, f.ts, f.line,
       CASE WHEN e.channel = '' THEN 'no_channel' ELSE 'no_topic' END AS reason
FROM (@EDITS@) e JOIN (SELECT DISTINCT recv_id, ts, line FROM feed_lines) f USING (recv_id)
WHERE e.channel = '' OR e.topic = ''
