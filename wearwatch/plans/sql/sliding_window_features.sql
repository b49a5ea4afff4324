WITH copies AS (
    SELECT *, time_bucket(INTERVAL 4 SECOND, instant) + to_seconds(4 * unnest(range(1, 51))) AS window_end
    FROM @message_decode
), gathered AS (
    SELECT machine, window_end, count(*) AS n_records, max({ms: instant_ms, msg_offset: msg_offset, instant: instant, tick: tick}) AS newest,
        {{ list($sensor ORDER BY instant_ms DESC, msg_offset DESC) AS last_$sensor }}
    FROM copies
    GROUP BY machine, window_end
    HAVING count(DISTINCT instant_ms) >= 36
)
SELECT machine, window_end, n_records, newest.msg_offset, newest.instant, newest.tick, {{ last_$sensor[1] AS $sensor }},
    {{ list_avg(last_$sensor[:$length]) AS ${sensor}_mean$length,
    list_stddev_samp(last_$sensor[:$length]) AS ${sensor}_std$length }}
FROM gathered
