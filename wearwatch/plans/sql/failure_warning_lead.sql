SELECT f.machineid, f.tick, f.datetime, count(prediction) AS n_scored, count(*) FILTER (predicted = 1) AS n_warnings,
    f.tick - min(s.tick) FILTER (predicted = 1) AS lead_ticks,
    (epoch_us(f.datetime) - epoch_us(min_by(s.datetime, s.tick) FILTER (predicted = 1))) / 3.6e9 AS lead_hours
FROM (FROM @history WHERE 1 IN ({{ failure$n }})) f
LEFT JOIN @batch_score_history s ON s.machineid = f.machineid AND s.tick BETWEEN f.tick - 84 AND f.tick
GROUP BY f.machineid, f.tick, f.datetime
