WITH records AS MATERIALIZED @arrivals,
gathered AS (
    SELECT r.msg_offset, {{ list(o.$sensor ORDER BY o.instant_ms DESC, o.msg_offset DESC) AS last_$sensor }}
    FROM records r
    JOIN records o ON o.machine = r.machine AND o.msg_offset <= r.msg_offset
    WHERE r.is_fresh
    GROUP BY r.msg_offset
    HAVING count(DISTINCT o.instant_ms) >= 36
), emitted AS (
    SELECT *, row_number() OVER (PARTITION BY machine ORDER BY msg_offset) AS place
    FROM gathered JOIN records USING (msg_offset)
)
SELECT msg_offset, machine, instant, tick, {{ $sensor }},
    {{ list_avg(last_$sensor[:$length]) AS ${sensor}_mean$length,
    list_stddev_samp(last_$sensor[:$length]) AS ${sensor}_std$length }},
    {{ coalesce(place + 1 - max(place) FILTER (e.$counter AND place > 1) OVER so_far,
        first(tick) OVER so_far + place - 1) AS $counter }}
FROM emitted e
WINDOW so_far AS (PARTITION BY machine ORDER BY place)
