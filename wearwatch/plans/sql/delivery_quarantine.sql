SELECT file_id, line_no, target_table, line_text, reason
FROM @checked_delivery_lines
WHERE reason IS NOT NULL
