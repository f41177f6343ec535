SELECT data_hora, placa_veiculo, velocidade_medida, latitude, longitude, numero_serie, bairro, regiao, cod_veiculo,
       desc_veiculo, contador, tempo, metres, reason
FROM ${measured_days}
WHERE reason IS NOT NULL
