WITH fresh AS (
    FROM @arrivals WHERE is_fresh
), rolled AS (
    SELECT *, row_number() OVER (PARTITION BY machine ORDER BY msg_offset) AS place,
        {{ avg($sensor) OVER last$length AS ${sensor}_mean$length,
        stddev_samp($sensor) OVER last$length AS ${sensor}_std$length }}
    FROM fresh
    WINDOW {{ last$length AS (PARTITION BY machine ORDER BY msg_offset ROWS $length - 1 PRECEDING) }}
)
SELECT msg_offset, machine, instant, tick, {{ $sensor }}, COLUMNS('_(mean|std)'),
    {{ coalesce(place + 1 - max(place) FILTER (r.$counter AND place > 36) OVER so_far,
        first(tick) OVER so_far + place - 36) AS $counter }}
FROM rolled r
WHERE place >= 36
WINDOW so_far AS (PARTITION BY machine ORDER BY place)
