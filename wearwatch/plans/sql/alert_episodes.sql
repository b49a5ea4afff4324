WITH runs AS (
    SELECT *, count(*) FILTER (predicted = 0) OVER (PARTITION BY machineid ORDER BY tick) AS calm_rows,
        tick = max(tick) OVER (PARTITION BY machineid) AS is_last
    FROM @judged_predictions
)
SELECT machineid, min(tick) AS first_tick, max(tick) AS last_tick, min_by(datetime, tick) AS started_at,
    max_by(datetime, tick) AS ended_at, max(prediction) AS peak, bool_or(label = 1) AS confirmed, bool_or(is_last) AS ongoing
FROM runs
WHERE predicted = 1
GROUP BY machineid, calm_rows
