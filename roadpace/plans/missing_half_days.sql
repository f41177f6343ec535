SELECT start AS window_start, start + INTERVAL 12 HOUR AS window_end
FROM generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2023-02-28 12:00:00', INTERVAL 12 HOUR) calendar(start)
WHERE NOT EXISTS (SELECT 1 FROM loaded_speeds WHERE data_hora::DATE = start::DATE)
