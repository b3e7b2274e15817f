SELECT channel, topic, count(*) AS n, count(DISTINCT editor) AS n_editors,
       CAST(sum(delta) AS BIGINT) AS net_delta, CAST(sum(abs(delta)) AS BIGINT) AS abs_delta,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (@EDITS@) GROUP BY 1, 2
