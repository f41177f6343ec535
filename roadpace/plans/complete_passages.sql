SELECT datahorapassagem AS data_hora, placaveiculo AS placa_veiculo, velocidademedida AS velocidade_medida,
       replace(latitude, ',', '.') AS latitude, replace(longitude, ',', '.') AS longitude,
       numeroserie AS numero_serie, bairro, regiao, cod_veiculo, desc_veiculo
FROM ${passages_with_dimensions}
WHERE COLUMNS(*) IS NOT NULL
  AND trim(placaveiculo, ' ') <> '' AND NOT isnan(velocidademedida) AND NOT isnan(velocidadeconsiderada)
