WITH e AS (
  SELECT channel,
         regexp_full_match(editor, '(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])')
         OR (regexp_full_match(editor, '[0-9A-Fa-f:]+') AND length(editor) - length(replace(editor, ':', '')) >= 2)
         OR regexp_matches(editor, '^~[0-9]') AS anon
  FROM (@EDITS@))
SELECT channel, count(*) AS n, count(*) FILTER (WHERE anon) AS n_anonymous,
       count(*) FILTER (WHERE anon) / count(*) AS share
FROM e GROUP BY channel
