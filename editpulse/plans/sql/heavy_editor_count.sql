WITH per_editor AS (
  SELECT epoch_us(ts) // 10000000 AS w, editor, sum(abs(delta)) AS chars
  FROM (@EDITS@) GROUP BY 1, 2)
SELECT to_timestamp(0) + to_microseconds(w * 10000000) AS window_start,
       to_timestamp(0) + to_microseconds(w * 10000000 + 10000000) AS window_end,
       count(*) FILTER (WHERE chars > 100) AS n_editors
FROM per_editor GROUP BY w
