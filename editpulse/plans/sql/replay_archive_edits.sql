@ARCHIVE_EDITS@
