SELECT file_id, count(line_no) AS data_lines, count(reason) AS bad_lines,
    min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
    first(reason ORDER BY line_no) FILTER (reason IS NOT NULL) AS first_reason,
    if(count(reason) = 0, 'loaded', 'rejected') AS status,
    if(count(reason) = 0, count(line_no), 0) AS loaded_rows
FROM (SELECT DISTINCT file_id FROM delivery_lines)
LEFT JOIN @checked_delivery_lines USING (file_id)
GROUP BY file_id
