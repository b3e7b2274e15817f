WITH RECURSIVE e AS (
  SELECT *, row_number() OVER (ORDER BY ts NULLS FIRST, recv_id NULLS FIRST) AS pos,
         regexp_replace(line, '\x03[0-9]{0,2}(,[0-9]{0,2})?|[\x02\x0F\x16\x1D\x1F]', '', 'g') AS c
  FROM (SELECT DISTINCT ON (recv_id) * FROM (@EDITS_WITH_LINES@))),
pages AS (SELECT * FROM e WHERE topic <> '' AND NOT starts_with(topic, 'Special:')),
moves AS (
  SELECT pos, channel, regexp_extract(c, 'moved \[\[([^\]]+)\]\] to \[\[([^\]]+)\]\]', 1) AS source,
         regexp_extract(c, 'moved \[\[([^\]]+)\]\] to \[\[([^\]]+)\]\]', 2) AS target
  FROM e WHERE topic = 'Special:Log/move'),
titles AS (SELECT pos, channel, topic AS title FROM pages UNION ALL SELECT pos, channel, target FROM moves WHERE source <> ''),
later AS (
  SELECT t.pos, min(m.pos) AS next FROM titles t
  JOIN moves m ON m.channel = t.channel AND m.source = t.title AND m.pos > t.pos GROUP BY t.pos),
walk(pos, place, title, n) AS (
  SELECT pos, pos, topic, 0 FROM pages
  UNION ALL
  SELECT w.pos, m.pos, m.target, w.n + 1 FROM walk w JOIN later l ON l.pos = w.place JOIN moves m ON m.pos = l.next)
SELECT recv_id, ts, channel, topic, current_topic, n_moves
FROM pages JOIN (SELECT pos, arg_max(title, n) AS current_topic, max(n) AS n_moves FROM walk GROUP BY pos) USING (pos)
