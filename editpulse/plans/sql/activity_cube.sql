WITH e AS (SELECT DISTINCT ON (recv_id) recv_id, ts, editor, regexp_extract(line, '#[^ ]*') AS irc FROM (@EDITS_WITH_LINES@)),
     known AS (SELECT irc_channel, min(channel) AS channel FROM editions GROUP BY 1),
     named AS (SELECT date_trunc('hour', e.ts) AS hour, e.editor, coalesce(w.family, '') AS family, coalesce(k.channel, '') AS edition
               FROM e LEFT JOIN known k ON k.irc_channel = e.irc LEFT JOIN wikis w ON w.channel = k.channel)
SELECT hour, family, edition, count(*) AS n, count(DISTINCT editor) AS n_editors FROM named
GROUP BY GROUPING SETS ((hour, family, edition), (hour, family), (hour), (family, edition), (family), ())
HAVING count(*) > 0
