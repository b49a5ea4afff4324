WITH files AS (
    SELECT 'Machine' || regexp_extract(file_name, '[0-9]+') AS machine, string_split_regex(file_text, '\r?\n') AS texts
    FROM history_files
    WHERE regexp_full_match(file_name, 'machine_[0-9]+\.csv')
), numbered AS (
    SELECT machine, list_reverse(string_split(texts[1], ',')) AS backwards, unnest(texts) AS line_text,
        generate_subscripts(texts, 1) AS line_no
    FROM files
), named AS (
    SELECT machine, line_no, string_split(line_text, ',') AS cells,
        cells[len(backwards) + 1 - list_position(backwards, 'time')] AS tick,
        {{ cells[len(backwards) + 1 - list_position(backwards, '$sensor')] AS $sensor }},
        {{ cells[len(backwards) + 1 - list_position(backwards, '$counter')] AS $counter }},
        {{ cells[len(backwards) + 1 - list_position(backwards, 'failure$n')] AS failure$n }}
    FROM numbered
    WHERE line_no > 1 AND line_text != ''
)
SELECT machine, line_no, coalesce(try_cast(tick AS BIGINT), 0) AS tick,
    {{ coalesce(try_cast($sensor AS DOUBLE), 0) AS $sensor }},
    {{ coalesce(try_cast($counter AS BIGINT) = 1, false)::INT AS $counter }},
    greatest(0, {{ regexp_full_match(failure$n, '\+?0{0,8}1')::INT }}) AS any_failure
FROM named
WHERE list_bool_and([x IS NULL OR regexp_full_match(x, '[+-]?[0-9]{1,9}') FOR x IN [tick, {{ $counter }}]])
    AND list_bool_and([
        x IS NULL OR (regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(try_cast(x AS DOUBLE)))
        FOR x IN [{{ $sensor }}]
    ])
