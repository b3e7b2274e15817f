SELECT * FROM (@EDITS@) e
WHERE channel IN (SELECT channel FROM editions WHERE subscribed)
