SELECT start::DATE AS load_day, start AS window_start, start + INTERVAL 86399 SECOND AS window_end
FROM generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2023-06-02', INTERVAL 1 DAY) calendar(start)
WHERE NOT EXISTS (SELECT 1 FROM load_history WHERE data_hora::DATE = start::DATE)
  AND NOT EXISTS (SELECT 1 FROM loaded_speeds WHERE data_hora::DATE = start::DATE)
