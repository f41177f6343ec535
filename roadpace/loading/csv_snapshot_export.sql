WITH measured AS MATERIALIZED ${measured_days},
positions AS (
    SELECT row_number() OVER (PARTITION BY batch_start ORDER BY placa_veiculo, measured) - 1 AS id,
           data_hora, placa_veiculo, velocidade_medida, latitude, longitude, numero_serie, bairro, regiao,
           cod_veiculo, desc_veiculo
    FROM measured
)
SELECT strftime(min(data_hora) OVER batch, '%Y%m%dT%H%M%S') || '_'
           || strftime(max(data_hora) OVER batch, '%Y%m%dT%H%M%S') AS snapshot_label,
       * EXCLUDE (batch_start)
FROM positions NATURAL JOIN ${speed_rows}
WINDOW batch AS (PARTITION BY batch_start)
