-- A stripped log line restored to the live form (one trailing CR dropped).
regexp_replace(regexp_replace(line, '\r$', ''),
  '(?s)^(.*? :)14\[\[07(.*?)14\]\]4 ([^ \t\n\x0B\f\r]*)10 02([^ \t\n\x0B\f\r]*) 5\* 03(.*?) 5\* (?:(\([+-][0-9]+\)) |)10(.*)$',
  '\1[[\2]] \3 \4 * \5 * \6 \7')
