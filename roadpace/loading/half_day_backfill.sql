SELECT (SELECT coalesce(max(id), 0) FROM loaded_speeds)
       + row_number() OVER (ORDER BY batch_start, placa_veiculo, speeds) AS id,
       * EXCLUDE (batch_start), batch_start
FROM ${average_speed_by_window} speeds
WHERE batch_start IN (SELECT window_start FROM ${missing_half_days})
