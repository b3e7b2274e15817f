WITH c AS (SELECT word, count(*) AS n FROM (SELECT unnest(string_split(line, ' ')) AS word FROM typed_lines) GROUP BY 1),
     r AS (SELECT *, CAST(row_number() OVER (ORDER BY n DESC, word ASC) AS INTEGER) AS rank FROM c)
SELECT rank, word, n FROM r WHERE rank <= 20
