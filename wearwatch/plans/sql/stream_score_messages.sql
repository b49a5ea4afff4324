SELECT machine AS msg_key, machine, instant, tick, volt, pressure, rotate, vibration, {{ error$n }}, {{ service$n }},
    prediction
FROM @live_predictions
