WITH totals AS (
    SELECT *, {{ sum($counter) OVER whole AS n_$counter, max(tick) FILTER ($counter = 1) OVER whole AS final_$counter }}
    FROM @history
    WINDOW whole AS (PARTITION BY machineid)
)
SELECT machineid, tick,
    {{ CASE WHEN n_$counter = 1 THEN if(tick <= final_$counter, tick, 0)
        ELSE tick - coalesce(max(tick) FILTER (t.$counter = 1 AND tick < final_$counter) OVER earlier, 0) END AS $counter }}
FROM totals t
WINDOW earlier AS (PARTITION BY machineid ORDER BY tick ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
