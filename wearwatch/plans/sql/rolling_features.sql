WITH recent AS (
    SELECT machineid, tick, datetime,
        {{ list_reverse(list(CASE WHEN isfinite($sensor) THEN $sensor END) OVER frame) AS last_$sensor }}
    FROM @history
    WINDOW frame AS (PARTITION BY machineid ORDER BY tick ROWS 35 PRECEDING)
)
SELECT machineid, tick, datetime,
    {{ if(list_count(last_$sensor[:$length]) = $length, list_avg(last_$sensor[:$length]), NULL) AS ${sensor}_mean$length,
    if(list_count(last_$sensor[:$length]) = $length, list_stddev_samp(last_$sensor[:$length]), NULL) AS ${sensor}_std$length }}
FROM recent
