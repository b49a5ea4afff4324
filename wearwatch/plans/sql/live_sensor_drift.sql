WITH live AS (
    SELECT machine, unnest([{{ '$sensor' }}]) AS sensor, unnest([{{ $sensor }}]) AS reading FROM @message_decode
), stored AS (
    SELECT 'Machine' || machineid AS machine, sensor, count(*) AS n, avg(reading) AS stored_mean, stddev_samp(reading) AS stored_std
    FROM (SELECT machineid, unnest([{{ '$sensor' }}]) AS sensor, unnest([{{ $sensor }}]) AS reading FROM telemetry)
    WHERE isfinite(reading)
    GROUP BY ALL
)
SELECT machine, sensor, count(*) AS live_n, avg(reading) AS live_mean, coalesce(n, 0) AS stored_n, stored_mean, stored_std,
    sum((abs(reading - stored_mean) > 3 * stored_std)::INT)::BIGINT AS n_outside
FROM live
LEFT JOIN stored USING (machine, sensor)
GROUP BY ALL
