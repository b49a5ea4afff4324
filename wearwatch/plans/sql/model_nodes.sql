SELECT file_name[:-7] AS machine, unnest(nodes, recursive := true)
FROM model_files
WHERE file_name LIKE '%.model'
