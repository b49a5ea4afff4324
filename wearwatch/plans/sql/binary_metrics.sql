WITH cells AS (
    SELECT machine, count(*) AS n,
        count(*) FILTER (label = 1 AND predicted = 1) AS tp, count(*) FILTER (label = 0 AND predicted = 1) AS fp,
        count(*) FILTER (label = 1 AND predicted = 0) AS fn, count(*) FILTER (label = 0 AND predicted = 0) AS tn
    FROM (SELECT unnest(['Machine' || machineid, 'all']) AS machine, label, predicted FROM @judged_predictions)
    GROUP BY machine
)
SELECT machine, tp, fp, fn, tn, (tp + tn) / n AS accuracy, greatest(tp + fn, fp + tn) / n AS no_information_rate,
    2 * (tp * tn - fp * fn) / nullif((tp + fp) * (fp + tn) + (tp + fn) * (fn + tn), 0) AS kappa,
    tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity,
    tp / nullif(tp + fp, 0) AS ppv, tn / nullif(tn + fn, 0) AS npv,
    (tp + fn) / n AS prevalence, tp / n AS detection_rate, (tp + fp) / n AS detection_prevalence,
    (sensitivity + specificity) / 2 AS balanced_accuracy
FROM cells
