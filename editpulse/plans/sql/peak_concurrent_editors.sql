WITH e AS (SELECT editor, ts, channel FROM (@EDITS@) WHERE editor <> ''),
     g AS (SELECT *, CASE WHEN epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY editor ORDER BY ts)) <= 1800000000
                          THEN 0 ELSE 1 END AS brk FROM e),
     s AS (SELECT *, sum(brk) OVER (PARTITION BY editor ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g),
     -- Sessions as in editor_sessions, in microseconds.
     sess AS (SELECT editor, epoch_us(min(ts)) AS a, epoch_us(max(ts)) AS b FROM s GROUP BY editor, sid),
     -- The load only rises where a session starts, so these instants and each hour's first one suffice.
     instants AS (SELECT a AS t FROM sess UNION
                  SELECT h * 3600000000 FROM (SELECT DISTINCT unnest(range(a // 3600000000, b // 3600000000 + 1)) AS h FROM sess)),
     load AS (SELECT i.t, count(*) AS n FROM instants i JOIN sess ON sess.a <= i.t AND sess.b >= i.t GROUP BY i.t),
     best AS (SELECT t // 3600000000 AS h, t, n, row_number() OVER (PARTITION BY t // 3600000000 ORDER BY n DESC, t) AS r FROM load)
SELECT to_timestamp(0) + to_microseconds(h * 3600000000) AS hour, n AS peak, to_timestamp(0) + to_microseconds(t) AS peak_at
FROM best WHERE r = 1
