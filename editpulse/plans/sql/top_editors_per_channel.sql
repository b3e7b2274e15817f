WITH c AS (SELECT channel, editor, count(*) AS n FROM (@EDITS@) GROUP BY 1, 2),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY channel ORDER BY n DESC, editor ASC) AS INTEGER) AS rank FROM c)
SELECT channel, rank, editor, n FROM r WHERE rank <= 10
