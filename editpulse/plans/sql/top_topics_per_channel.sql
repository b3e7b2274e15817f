WITH c AS (SELECT channel, topic, count(*) AS n, count(DISTINCT editor) AS n_editors FROM (@EDITS@) GROUP BY 1, 2),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY channel ORDER BY n DESC, topic ASC) AS INTEGER) AS rank FROM c)
SELECT channel, rank, topic, n, n_editors FROM r WHERE rank <= 10
