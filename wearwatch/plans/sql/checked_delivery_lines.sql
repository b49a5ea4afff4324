WITH split AS (
    SELECT *, regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_quoted,
        [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
         FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS cells
    FROM delivery_lines
    WHERE line_no != 1
), named AS (
    SELECT *, if(target_table = 'machines', NULL, cells[1]) AS time_text,
        if(target_table = 'machines', cells[1], cells[2]) AS id_text,
        CASE target_table WHEN 'telemetry' THEN cells[3:6] WHEN 'machines' THEN [cells[3]] END AS numbers,
        CASE target_table WHEN 'telemetry' THEN NULL WHEN 'machines' THEN cells[2] ELSE cells[3] END AS words
    FROM split
)
SELECT *,
    CASE WHEN NOT well_quoted OR len(cells) != if(target_table = 'telemetry', 6, 3) THEN 'fields'
         WHEN time_text IS NOT NULL AND (try_cast(time_text AS TIMESTAMP) IS NULL OR time_text LIKE '0000%'
             OR NOT regexp_full_match(time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'))
             THEN 'datetime'
         WHEN NOT regexp_full_match(id_text, '\d{1,18}') OR NOT list_bool_and([
             x = 'NaN' OR (regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(try_cast(x AS DOUBLE)))
             FOR x IN numbers]) THEN 'number'
         WHEN length(words) > 50 THEN 'length' END AS reason
FROM named
