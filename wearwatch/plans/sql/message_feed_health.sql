SELECT machine, count(*) AS n_records, count(*) FILTER (NOT is_fresh) AS stale,
    count(*) - count(DISTINCT instant_ms) AS repeats,
    count(*) FILTER (msg_key IS DISTINCT FROM machine) AS wrong_keys,
    max(tick) - min(tick) + 1 - count(DISTINCT tick) AS missing_ticks,
    max(epoch_us(received_at) - epoch_us(instant)) AS max_delay_us,
    count(*) FILTER (received_at > previous_arrival + INTERVAL 200 SECOND) AS pauses
FROM @arrivals
GROUP BY machine
