SELECT file_path, line_no, @REPAIR@ AS line FROM archive_lines
