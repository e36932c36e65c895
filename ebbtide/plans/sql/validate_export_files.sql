SELECT file_id, line_no, folder, source_name, reason, line FROM $delivered_lines WHERE reason IS NOT NULL
