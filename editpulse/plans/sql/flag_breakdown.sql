WITH e AS (SELECT channel, split_part(flags, ' ', 1) AS fs FROM (@EDITS@)),
     f AS (SELECT unnest(['!', 'N', 'M', 'B']) AS flag)
SELECT e.channel, f.flag, count(*) AS n FROM e, f WHERE contains(e.fs, f.flag) GROUP BY 1, 2
