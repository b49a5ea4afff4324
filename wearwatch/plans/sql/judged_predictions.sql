FROM @batch_score_history
JOIN @failure_label USING (machineid, tick)
WHERE prediction IS NOT NULL
