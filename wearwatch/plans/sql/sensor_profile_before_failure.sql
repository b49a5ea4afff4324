WITH history AS @history,
failed AS (
    SELECT machineid, tick, unnest([{{ CASE WHEN failure$n = 1 THEN 'comp$n' END }}]) AS comp FROM history
), nearest AS (
    SELECT h.machineid, h.tick, {{ $sensor }}, comp, min(f.tick - h.tick)::INT AS ticks_before
    FROM history h
    JOIN failed f ON f.machineid = h.machineid AND f.tick - h.tick BETWEEN 0 AND 84 AND comp IS NOT NULL
    GROUP BY ALL
)
SELECT comp, ticks_before, count(*) AS readings, {{ avg($sensor) FILTER (isfinite($sensor)) AS ${sensor}_mean }}
FROM nearest
GROUP BY ALL
