SELECT regiao, count(*) FILTER (b.tempo IS NULL) AS only_original, count(*) FILTER (a.tempo IS NULL) AS only_aligned,
       count(a.tempo + b.tempo) AS matched_rows,
       count(*) FILTER (a.velocidade_media <> b.velocidade_media) AS differing_rows,
       avg(abs(a.velocidade_media - b.velocidade_media)) AS mean_abs_diff,
       max(abs(a.velocidade_media - b.velocidade_media)) AS max_abs_diff
FROM ${average_speed_daily} a
FULL JOIN ${average_speed_aligned} b USING (data_hora, placa_veiculo, velocidade_medida, latitude, longitude,
                                            numero_serie, bairro, regiao, cod_veiculo, desc_veiculo)
GROUP BY ALL
