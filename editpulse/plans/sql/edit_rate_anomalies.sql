WITH e AS (SELECT epoch_us(ts) // 10000000 AS w, channel FROM (@EDITS@)),
     bounds AS (SELECT min(w) AS lo, max(w) AS hi FROM e),
     chans AS (SELECT DISTINCT channel FROM e),
     grid AS (SELECT c.channel, g.w FROM chans c, bounds b, range(b.lo, b.hi + 1) g(w)),
     counts AS (SELECT w, channel, count(*) AS n FROM e GROUP BY 1, 2),
     filled AS (SELECT g.channel, g.w, coalesce(c.n, 0) AS n FROM grid g LEFT JOIN counts c USING (channel, w)),
     -- Population mean and deviation over every window of the range, empty ones as 0.
     sums AS (SELECT channel, count(*) AS k, sum(n) AS s1, sum(n * n) AS s2 FROM filled GROUP BY channel),
     stats AS (SELECT channel, s1 / k AS mean,
                      sqrt(greatest(s2 / k - (s1 / k) * (s1 / k), 0.0)) AS sd FROM sums)
SELECT f.channel, to_timestamp(0) + to_microseconds(f.w * 10000000) AS window_start,
       to_timestamp(0) + to_microseconds(f.w * 10000000 + 10000000) AS window_end, f.n, s.mean, s.sd
FROM filled f JOIN stats s USING (channel) WHERE f.n > s.mean + 3 * s.sd
