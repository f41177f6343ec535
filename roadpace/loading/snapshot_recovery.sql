SELECT (SELECT coalesce(max(id), 0) FROM loaded_speeds)
       + row_number() OVER (ORDER BY data_hora::DATE, placa_veiculo, absent) AS id, *
FROM (SELECT * FROM ${archived_speeds} EXCEPT SELECT * EXCLUDE (id) FROM loaded_speeds) absent
