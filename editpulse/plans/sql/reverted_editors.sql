WITH e AS (
  SELECT channel, editor,
         regexp_extract(regexp_replace(line, '\x03[0-9]{0,2}(,[0-9]{0,2})?|[\x02\x0F\x16\x1D\x1F]', '', 'g'),
                        '(Reverted |Undid )[^\[]*by \[\[Special:Contributions/([^\[\]|]+)[|\]]', 2) AS named
  FROM (@EDITS_WITH_LINES@)),
own AS (SELECT channel, editor, count(*) AS n FROM e GROUP BY ALL)
SELECT e.channel, e.named AS reverted_editor, count(*) AS n_reverts,
       count(DISTINCT e.editor) AS n_reverters, coalesce(any_value(own.n), 0) AS n_edits
FROM e LEFT JOIN own ON own.channel = e.channel AND own.editor = e.named
WHERE e.named <> '' GROUP BY e.channel, e.named
