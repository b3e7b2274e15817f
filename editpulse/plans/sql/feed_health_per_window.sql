WITH p AS (SELECT f.*, e.channel FROM feed_lines f
           LEFT JOIN (SELECT DISTINCT recv_id, channel FROM (@EDITS@)) e USING (recv_id))
SELECT to_timestamp(0) + to_microseconds(epoch_us(ts) // 10000000 * 10000000) AS window_start,
       to_timestamp(0) + to_microseconds(epoch_us(ts) // 10000000 * 10000000 + 10000000) AS window_end,
       count(*) AS n_lines, count(DISTINCT recv_id) AS n_distinct_ids,
       count(*) FILTER (WHERE contains(line, 'PRIV')) AS n_messages,
       count(*) FILTER (WHERE starts_with(line, 'PING ')) AS n_pings,
       count(*) FILTER (WHERE line IS NULL OR line = '' OR line = chr(13)) AS n_empty,
       count(*) FILTER (WHERE contains(line, 'PRIV') AND channel = '') AS n_no_channel
FROM p GROUP BY 1, 2
