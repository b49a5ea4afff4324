WITH changes AS (
    FROM @live_predictions
    WHERE has_model
    QUALIFY (prediction > 0.5) != lag(prediction > 0.5, 1, false) OVER (PARTITION BY machine ORDER BY instant)
)
SELECT machine, instant, tick, prediction, if(prediction > 0.5, 'raised', 'cleared') AS alert,
    count(*) FILTER (prediction > 0.5) OVER (PARTITION BY machine ORDER BY instant) AS alert_no
FROM changes
