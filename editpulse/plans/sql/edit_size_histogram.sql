SELECT channel,
       CASE WHEN delta > 0 THEN 'added' WHEN delta < 0 THEN 'removed' ELSE 'none' END AS direction,
       CAST(CASE WHEN delta = 0 THEN 0 ELSE floor(log2(abs(delta))) END AS INTEGER) AS bucket,
       count(*) AS n
FROM (@EDITS@) GROUP BY 1, 2, 3
