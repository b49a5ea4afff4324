SELECT msg_offset, received_at, msg_key, json_extract_string(body, 'machine') AS machine,
    try_cast(rtrim(instant_text, 'Z')[:26] AS TIMESTAMP) AS instant,
    try_cast(json_extract_string(body, 'tick') AS BIGINT) AS tick,
    {{ try_cast(json_extract_string(body, '$sensor') AS DOUBLE) AS $sensor }},
    {{ json_extract_string(body, '$counter') = 'true' AS $counter }},
    try_cast(json_extract_string(body, 'prediction') AS DOUBLE) AS prediction,
    epoch_ms(try_cast(rtrim(instant_text, 'Z')[:23] AS TIMESTAMP)) AS instant_ms
FROM @checked_messages
WHERE reason IS NULL
