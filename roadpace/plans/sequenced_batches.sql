-- Over `batched`: distinct clean passages with their batch_start.
SELECT *, count(*) OVER (PARTITION BY batch_start, placa_veiculo) AS contador,
       lag(data_hora) OVER track AS previous_time,
       lag(latitude) OVER track AS previous_latitude, lag(longitude) OVER track AS previous_longitude,
       lead(data_hora) OVER track AS next_time,
       lead(latitude) OVER track AS next_latitude, lead(longitude) OVER track AS next_longitude
FROM batched
WINDOW track AS (PARTITION BY batch_start, placa_veiculo
                 ORDER BY data_hora, velocidade_medida, latitude, longitude, numero_serie, bairro, regiao,
                          cod_veiculo, desc_veiculo)
