WITH f AS (SELECT ts, regexp_replace(line, '\x03[0-9]{0,2}(,[0-9]{0,2})?|[\x02\x0F\x16\x1D\x1F]', '', 'g') AS c
           FROM feed_lines WHERE contains(line, 'PRIV')),
     e AS (SELECT ts, regexp_extract(c, '#([0-9A-Za-z_]+)\.wikipedia', 1) AS channel,
                  regexp_extract(c, '\*[ \t\n\x0B\f\r](.*?)[ \t\n\x0B\f\r]\*[ \t\n\x0B\f\r](?:\([+-][0-9]+\)[ \t\n\x0B\f\r])?[ \t\n\x0B\f\r]?(.*)$', 2) AS comment
           FROM f)
SELECT to_timestamp(0) + to_microseconds(epoch_us(ts) // 3600000000 * 3600000000) AS window_start,
       to_timestamp(0) + to_microseconds(epoch_us(ts) // 3600000000 * 3600000000 + 3600000000) AS window_end,
       channel, count(*) AS n,
       count(*) FILTER (WHERE regexp_matches(comment, '(?i)(^|[^a-z])(revert|reverted|reverting|rv|rvv|undid|undo|rollback)([^a-z]|$)')) AS n_reverts,
       count(*) FILTER (WHERE regexp_matches(comment, '(?i)(^|[^a-z])(revert|reverted|reverting|rv|rvv|undid|undo|rollback)([^a-z]|$)')) / count(*) AS share
FROM e GROUP BY 1, 2, 3
