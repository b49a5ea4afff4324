WITH parsed AS (
    SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS body FROM sensor_messages
), typed AS (
    SELECT *, json_extract_string(body, 'instant') AS instant_text,
        [coalesce(json_type(body, name), 'NULL') FOR name IN ['machine', 'instant']] AS text_types,
        [coalesce(json_type(body, name), 'NULL') FOR name IN ['tick', {{ '$sensor' }}]] AS number_types,
        [coalesce(json_type(body, name), 'NULL') FOR name IN [{{ '$counter' }}]] AS flag_types
    FROM parsed
)
SELECT *,
    CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
         WHEN list_contains(text_types || number_types || flag_types, 'NULL') THEN 'missing_field'
         WHEN list_distinct(text_types) != ['VARCHAR'] OR list_distinct(flag_types) != ['BOOLEAN']
             OR NOT list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], number_types)
             OR number_types[1] = 'DOUBLE' OR try_cast(json_extract_string(body, 'tick') AS BIGINT) IS NULL
             OR false IN ({{ isfinite(try_cast(json_extract_string(body, '$sensor') AS DOUBLE)) }})
             OR json_type(body, 'prediction') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 'wrong_type'
         WHEN NOT regexp_full_match(instant_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?Z')
             OR try_cast(instant_text[:10] AS DATE) IS NULL OR instant_text LIKE '0000%' THEN 'bad_instant' END AS reason
FROM typed
