WITH pairs AS (
    FROM unnest([{{ 'error$n' }}]) AS kinds(errorid), unnest([{{ 'comp$n' }}]) AS parts(comp)
), waits AS (
    SELECT p.errorid, p.comp, e.machineid, e.datetime, min(epoch_us(f.datetime) - epoch_us(e.datetime)) / 3.6e9 AS wait
    FROM pairs p
    LEFT JOIN machine_errors e ON e.errorid = p.errorid AND e.machineid IS NOT NULL AND e.datetime IS NOT NULL
    LEFT JOIN failures f ON f.machineid = e.machineid AND f.failure = p.comp
        AND f.datetime BETWEEN e.datetime AND e.datetime + INTERVAL 84 HOUR
    GROUP BY ALL
)
SELECT errorid, comp, count(machineid) AS n_errors, count(wait) AS n_followed,
    count(wait) / nullif(count(machineid), 0) AS followed_share, avg(wait) AS mean_hours
FROM waits
GROUP BY ALL
