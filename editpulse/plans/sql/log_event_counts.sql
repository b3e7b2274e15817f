SELECT channel, substr(topic, 13) AS log_type, count(*) AS n, count(DISTINCT editor) AS n_editors
FROM (@EDITS@) WHERE starts_with(topic, 'Special:Log/') GROUP BY 1, 2
