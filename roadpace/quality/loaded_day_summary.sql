SELECT *, EXISTS (FROM load_history WHERE data_hora::DATE = load_day) AS in_history, max(max_id) OVER () + 1 AS next_id
FROM (
    SELECT data_hora::DATE AS load_day, count(*) AS row_count, count(DISTINCT placa_veiculo) AS plates,
           min(data_hora) AS first_time, max(data_hora) AS last_time, min(id) AS min_id, max(id) AS max_id
    FROM loaded_speeds
    GROUP BY ALL
)
