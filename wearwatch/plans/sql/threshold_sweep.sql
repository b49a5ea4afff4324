SELECT threshold_pct::INT AS threshold_pct,
    count(*) FILTER (label = 1 AND prediction > threshold_pct / 100) AS tp,
    count(*) FILTER (label = 0 AND prediction > threshold_pct / 100) AS fp,
    count(*) FILTER (label = 1 AND prediction <= threshold_pct / 100) AS fn,
    count(*) FILTER (label = 0 AND prediction <= threshold_pct / 100) AS tn,
    tp / nullif(tp + fp, 0) AS ppv, tp / nullif(tp + fn, 0) AS sensitivity
FROM range(101) AS thresholds(threshold_pct)
LEFT JOIN @judged_predictions ON true
GROUP BY threshold_pct
