SELECT machineid, tick,
    {{ tick + 1 - coalesce(max(tick) FILTER (h.$counter = 1 AND tick > 36) OVER so_far, 1) AS $counter }}
FROM @history h
WHERE tick >= 36
WINDOW so_far AS (PARTITION BY machineid ORDER BY tick)
