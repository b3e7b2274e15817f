WITH e AS (SELECT editor, ts, channel FROM (@EDITS@) WHERE editor <> ''),
     g AS (SELECT *, CASE WHEN epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY editor ORDER BY ts)) <= 1800000000
                          THEN 0 ELSE 1 END AS brk FROM e),
     s AS (SELECT *, sum(brk) OVER (PARTITION BY editor ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT editor, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_edits,
       count(DISTINCT channel) AS n_channels
FROM s GROUP BY editor, sid
