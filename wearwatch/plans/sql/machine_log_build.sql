WITH known AS @events
SELECT t.datetime, t.machineid, {{ $sensor }},
    {{ (f$n.flag IS NOT NULL)::INT AS failure$n, (s$n.flag IS NOT NULL)::INT AS service$n }},
    {{ (e$n.flag IS NOT NULL)::INT AS error$n }}
FROM telemetry t
JOIN machines USING (machineid)
LEFT JOIN (FROM known WHERE flag = 'error1') e1 USING (machineid, datetime)
LEFT JOIN (FROM known WHERE flag = 'error2') e2 USING (machineid, datetime)
LEFT JOIN (FROM known WHERE flag = 'error3') e3 USING (machineid, datetime)
LEFT JOIN (FROM known WHERE flag = 'error4') e4 USING (machineid, datetime)
LEFT JOIN (FROM known WHERE flag = 'service1') s1 USING (machineid, datetime)
LEFT JOIN (FROM known WHERE flag = 'service2') s2 USING (machineid, datetime)
LEFT JOIN (FROM known WHERE flag = 'service3') s3 USING (machineid, datetime)
LEFT JOIN (FROM known WHERE flag = 'service4') s4 USING (machineid, datetime)
LEFT JOIN (FROM known WHERE flag = 'failure1') f1 USING (machineid, datetime)
LEFT JOIN (FROM known WHERE flag = 'failure2') f2 USING (machineid, datetime)
LEFT JOIN (FROM known WHERE flag = 'failure3') f3 USING (machineid, datetime)
LEFT JOIN (FROM known WHERE flag = 'failure4') f4 USING (machineid, datetime)
