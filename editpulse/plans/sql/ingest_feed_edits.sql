SELECT *, DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS date,
       CAST((epoch_us(ts) // 3600000000) % 24 AS INTEGER) AS hour
FROM (@EDITS@)
