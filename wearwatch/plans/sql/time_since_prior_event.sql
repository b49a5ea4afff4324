SELECT machineid, tick, {{ tick - coalesce(max(tick) FILTER (h.$counter = 1) OVER earlier, 0) AS $counter }}
FROM @history h
WINDOW earlier AS (PARTITION BY machineid ORDER BY tick ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
