WITH later AS (
    SELECT w.*, {{ r.$counter }}
    FROM @stream_window_features w
    JOIN @message_decode r USING (msg_offset)
    WINDOW earlier AS (PARTITION BY w.machine ORDER BY window_end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY coalesce(w.instant > max(w.instant) OVER earlier, true)
), emitted AS (
    SELECT *, row_number() OVER (PARTITION BY machine ORDER BY window_end) AS place FROM later
)
SELECT window_end, msg_offset, machine, {{ $sensor }}, COLUMNS('_(mean|std)'),
    {{ coalesce(place + 1 - max(place) FILTER (e.$counter AND place > 1) OVER so_far,
        first(tick) OVER so_far + place - 1) AS $counter }}
FROM emitted e
WINDOW so_far AS (PARTITION BY machine ORDER BY place)
