-- Six edit fields per line, as DuckDB (RE2) patterns. RE2's \s lacks the
-- vertical tab, so the white-space class is spelled out; \w and \d are ASCII.
SELECT @COLS@,
       regexp_extract(c, '(http[^ \t\n\x0B\f\r]*)[ \t\n\x0B\f\r]', 1) AS url,
       regexp_extract(c, '\[\[(.*?)\]\]', 1) AS topic,
       regexp_extract(c, '#([0-9A-Za-z_]+)\.wikipedia', 1) AS channel,
       regexp_extract(c, '\]\][ \t\n\x0B\f\r](.+)[ \t\n\x0B\f\r]http', 1) AS flags,
       regexp_extract(c, '\*[ \t\n\x0B\f\r](.*?)[ \t\n\x0B\f\r]\*', 1) AS editor,
       coalesce(try_cast(regexp_extract(c, '[ \t\n\x0B\f\r]\(([+-][0-9]+)\)[ \t\n\x0B\f\r]', 1) AS BIGINT), 0) AS delta
FROM (SELECT @COLS@,
             regexp_replace(coalesce(line, ''), '\x03[0-9]{0,2}(,[0-9]{0,2})?|[\x02\x0F\x16\x1D\x1F]', '', 'g') AS c
      FROM @SOURCE@)
