WITH gathered AS (
    SELECT machine, count(DISTINCT instant_ms) AS n_instants, max_by(r, (instant_ms, msg_offset)) AS newest,
        {{ list($sensor ORDER BY instant_ms DESC, msg_offset DESC) AS last_$sensor }}
    FROM @message_decode r
    GROUP BY machine
    HAVING n_instants >= 36
), unrounded AS (
    SELECT *,
    {{ list_avg(last_$sensor[:$length]) AS ${sensor}_mean$length,
    list_stddev_samp(last_$sensor[:$length]) AS ${sensor}_std$length }}
    FROM gathered
)
SELECT machine, n_instants, newest.instant, newest.tick, {{ newest.$sensor }},
    sign(COLUMNS('_(mean|std)')) * floor(abs(COLUMNS('_(mean|std)')) * 100 + 0.5000001) / 100
FROM unrounded
