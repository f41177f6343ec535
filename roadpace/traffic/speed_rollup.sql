SELECT (3 - grouping(regiao) - grouping(bairro) - grouping(cod_veiculo))::INTEGER AS group_depth,
       regiao, bairro, cod_veiculo, count(*) AS row_count, count(DISTINCT placa_veiculo) AS plates,
       avg(velocidade_medida) AS mean_measured, avg(velocidade_media) AS mean_derived,
       3600 * sum(distancia)::DOUBLE / nullif(sum(tempo), 0) AS overall_speed
FROM (SELECT DISTINCT * EXCLUDE (id) FROM loaded_speeds)
GROUP BY ROLLUP (regiao, bairro, cod_veiculo)
HAVING count(*) > 0
