-- Over `measured`: passages with their contador, metres and tempo.
SELECT batch_start, data_hora, placa_veiculo, velocidade_medida, latitude, longitude, numero_serie, bairro, regiao,
       cod_veiculo, desc_veiculo, contador, (metres * 0.001)::DECIMAL(12, 3) AS distancia, tempo,
       round_even(metres::DOUBLE / tempo * 3.6::DOUBLE * 1000, 0) / 1000 AS velocidade_media,
       strftime(data_hora, '%H:%M') AS hora_minuto
FROM measured
WHERE metres <> 0 AND tempo <> 0 AND velocidade_medida <= 400
