WITH inputs AS MATERIALIZED (SELECT *, msg_offset AS row_id FROM @window_emission_features)
SELECT window_end, r.machine, instant, tick, {{ r.$sensor }}, {{ r.$counter }}, coalesce(probability, prediction) AS prediction
FROM inputs
JOIN @message_decode r USING (msg_offset)
LEFT JOIN @probabilities USING (row_id)
