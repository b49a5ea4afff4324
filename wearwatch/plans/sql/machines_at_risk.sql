WITH latest AS (
    SELECT machineid, tick, datetime, prediction,
        sum(predicted) OVER (PARTITION BY machineid ORDER BY tick ROWS 35 PRECEDING)::BIGINT AS recent_warnings
    FROM @batch_score_history
    WHERE prediction IS NOT NULL
    QUALIFY tick = max(tick) OVER (PARTITION BY machineid)
)
SELECT row_number() OVER (ORDER BY prediction DESC, machineid)::INT AS place, *
FROM latest
QUALIFY place <= 20
