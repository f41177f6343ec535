WITH quartiles AS (
    SELECT latitude, longitude, sorted[(len(sorted) + 3) // 4] AS q1, sorted[(3 * len(sorted) + 3) // 4] AS q3
    FROM (SELECT latitude, longitude, list_sort(list(velocidade_media)) AS sorted FROM loaded_speeds GROUP BY ALL)
)
SELECT id, data_hora, placa_veiculo, latitude, longitude, velocidade_media, q1, q3
FROM loaded_speeds JOIN quartiles USING (latitude, longitude)
WHERE (velocidade_media * 1000)::BIGINT > 4 * (q3 * 1000)::BIGINT - 3 * (q1 * 1000)::BIGINT
