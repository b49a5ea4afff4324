SELECT machine, tick, instant, b.prediction AS batch_prediction, s.prediction AS stream_prediction,
    CASE WHEN instant IS NULL THEN 'batch_only'
         WHEN machineid IS NULL THEN 'stream_only'
         WHEN b.prediction IS NULL OR s.prediction IS NULL THEN 'unscored'
         WHEN abs(b.prediction - s.prediction) <= 1e-6 THEN 'same'
         ELSE 'different' END AS status
FROM (SELECT *, 'Machine' || machineid AS machine FROM @batch_score_history) b
FULL JOIN @live_predictions s USING (machine, tick)
