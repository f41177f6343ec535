SELECT (SELECT coalesce(max(id), 0) FROM loaded_speeds)
       + row_number() OVER (ORDER BY data_hora::DATE, placa_veiculo, speeds) AS id, *
FROM ${average_speed_daily} speeds
WHERE data_hora::DATE IN (SELECT load_day FROM ${missing_days})
