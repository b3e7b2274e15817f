SELECT editor, count(DISTINCT channel) AS n_channels,
       list_sort(list(DISTINCT channel)) AS channels, count(*) AS n
FROM (@EDITS@) WHERE channel <> '' AND editor <> ''
GROUP BY editor HAVING count(DISTINCT channel) >= 2
