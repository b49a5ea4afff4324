WITH chosen AS (
    FROM (SELECT machineid, model, CASE WHEN age BETWEEN 0 AND 1000 THEN age END AS years FROM machines)
    WHERE machineid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY machineid ORDER BY years DESC NULLS LAST, model NULLS LAST) = 1
), counted AS (
    SELECT model, coalesce(floor(years / 5) * 5, -1)::INT AS age_band,
        (SELECT count(DISTINCT datetime::DATE) FROM telemetry t WHERE t.machineid = c.machineid) AS n_days,
        (SELECT count(DISTINCT (datetime, failure)) FROM failures f
         WHERE f.machineid = c.machineid AND datetime IS NOT NULL AND failure IN ({{ 'comp$n' }})) AS failed
    FROM chosen c
)
SELECT model, age_band, count(*) AS n_machines, sum(n_days)::BIGINT AS machine_days,
    sum(failed)::BIGINT AS n_failures, sum(failed) / nullif(sum(n_days), 0) AS failures_per_day
FROM counted
GROUP BY ALL
