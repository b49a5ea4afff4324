SELECT machineid, tick, features, (36 - list_count(features))::INT AS n_missing, label
FROM (SELECT machineid, tick, [{{ $feature::FLOAT }}] AS features, label FROM @training_table)
