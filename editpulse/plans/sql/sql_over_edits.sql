SELECT topic, count(*) AS total FROM (@EDITS@) GROUP BY topic
