SELECT machineid, datetime,
    {{ count(*) OVER hours$length AS readings$length }},
    {{ avg($sensor) OVER hours$length AS ${sensor}_mean$length,
    stddev_samp($sensor) OVER hours$length AS ${sensor}_std$length }}
FROM (SELECT machineid, datetime, {{ CASE WHEN isfinite($sensor) THEN $sensor END AS $sensor }} FROM telemetry)
WHERE machineid IS NOT NULL AND datetime IS NOT NULL
WINDOW {{ hours$length AS (PARTITION BY machineid ORDER BY epoch_us(datetime) RANGE $length * 3600000000 - 1 PRECEDING) }}
QUALIFY row_number() OVER (PARTITION BY machineid, datetime) = 1
