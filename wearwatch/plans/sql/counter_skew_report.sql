WITH compared AS (
    SELECT machineid, unnest([{{ '$counter' }}]) AS counter, unnest([{{ s.$counter }}]) AS serving,
        unnest([{{ p.$counter }}]) AS prior_event, unnest([{{ c.$counter }}]) AS compat
    FROM @time_since_serving s
    JOIN @time_since_prior_event p USING (machineid, tick)
    JOIN @time_since_training_compat c USING (machineid, tick)
)
SELECT machineid, counter, count(*) AS n_rows,
    count(*) FILTER (serving != prior_event) AS serving_vs_prior,
    count(*) FILTER (serving != compat) AS serving_vs_compat,
    count(*) FILTER (compat != prior_event) AS compat_vs_prior,
    max(abs(serving - compat)) AS max_gap
FROM compared
GROUP BY ALL
