SELECT editor, count(*) AS n, count(DISTINCT channel) AS n_channels,
       count(DISTINCT (channel, topic)) AS n_topics, min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(sum(delta) AS BIGINT) AS net_delta, CAST(sum(abs(delta)) AS BIGINT) AS abs_delta,
       count(*) FILTER (WHERE contains(split_part(flags, ' ', 1), 'M')) AS n_minor
FROM (@EDITS@) GROUP BY editor
