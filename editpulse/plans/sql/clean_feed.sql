SELECT recv_id, ts,
       regexp_replace(coalesce(line, ''), '\x03[0-9]{0,2}(,[0-9]{0,2})?|[\x02\x0F\x16\x1D\x1F]', '', 'g') AS line
FROM feed_lines
