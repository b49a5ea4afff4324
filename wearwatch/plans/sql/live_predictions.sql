WITH inputs AS MATERIALIZED (SELECT *, msg_offset AS row_id FROM @stream_features)
SELECT r.* REPLACE (coalesce(probability, prediction) AS prediction), probability IS NOT NULL AS has_model
FROM @message_decode r
LEFT JOIN @probabilities p ON p.row_id = r.msg_offset
WHERE msg_offset IN (SELECT row_id FROM inputs)
