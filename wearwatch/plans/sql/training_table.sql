SELECT machineid, tick, {{ $feature }}, label
FROM (SELECT machineid, tick, {{ CASE WHEN isfinite($sensor) THEN $sensor END AS $sensor }} FROM @history)
JOIN @rolling_features USING (machineid, tick)
JOIN @time_since_prior_event USING (machineid, tick)
JOIN @failure_label USING (machineid, tick)
WHERE tick >= 36
