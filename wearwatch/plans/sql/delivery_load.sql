SELECT file_id, line_no, target_table, try_cast(time_text AS TIMESTAMP) AS datetime,
    try_cast(id_text AS BIGINT) AS machineid,
    if(target_table = 'telemetry', try_cast(numbers[1] AS DOUBLE), NULL) AS volt,
    try_cast(numbers[2] AS DOUBLE) AS rotate,
    try_cast(numbers[3] AS DOUBLE) AS pressure,
    try_cast(numbers[4] AS DOUBLE) AS vibration,
    if(target_table = 'machines', NULL, words) AS kind,
    if(target_table = 'machines', words, NULL) AS model,
    if(target_table = 'machines', try_cast(numbers[1] AS DOUBLE), NULL) AS age
FROM @checked_delivery_lines
QUALIFY count(reason) OVER (PARTITION BY file_id) = 0
