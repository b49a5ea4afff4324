WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY machine ORDER BY line_no) AS place FROM @accepted_history_lines
), totals AS (
    SELECT *, {{ sum($counter) OVER whole AS n_$counter, max(place) FILTER ($counter = 1) OVER whole AS final_$counter }}
    FROM placed
    WINDOW whole AS (PARTITION BY machine)
)
SELECT machine, place AS position, {{ $sensor }},
    {{ avg($sensor) OVER last$length AS ${sensor}_mean$length,
    stddev_samp($sensor) OVER last$length AS ${sensor}_std$length }},
    {{ CASE WHEN n_$counter = 1 THEN if(place <= final_$counter, place, 0)
        ELSE place - coalesce(max(place) FILTER (t.$counter = 1 AND place < final_$counter) OVER earlier, 0) END AS $counter }},
    max(any_failure) OVER (PARTITION BY machine ORDER BY place ROWS BETWEEN CURRENT ROW AND 84 FOLLOWING) AS label
FROM totals t
WINDOW earlier AS (PARTITION BY machine ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    {{ last$length AS (PARTITION BY machine ORDER BY place ROWS $length - 1 PRECEDING) }}
QUALIFY place >= 36
