WITH per_machine AS (
    SELECT datetime::DATE AS log_date, machineid, count(*) AS n, count(*) FILTER (predicted != label) AS wrong
    FROM @judged_predictions
    GROUP BY ALL
)
SELECT log_date, sum(n)::BIGINT AS n_rows, count(*) AS n_machines, sum(wrong)::BIGINT AS n_wrong,
    sum(wrong) / sum(n) AS error_rate, avg(wrong / n) AS machine_error_rate
FROM per_machine
GROUP BY log_date
