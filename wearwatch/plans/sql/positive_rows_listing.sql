SELECT machineid, tick, prediction, predicted, ticks_to_failure
FROM @judged_predictions
WHERE label = 1
