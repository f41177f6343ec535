WITH on_time AS (
    SELECT * FROM passages
    WHERE (datahorarecebimento >= datahorapassagem::DATE + INTERVAL 30 HOUR) IS NOT TRUE
),
before AS MATERIALIZED (WITH passages AS (SELECT * FROM on_time) SELECT * FROM ${average_speed_daily}),
after AS MATERIALIZED ${average_speed_daily},
differing AS (
    SELECT *, count(*) OVER (PARTITION BY data_hora, placa_veiculo, velocidade_medida, latitude, longitude,
                                          numero_serie, bairro, regiao, cod_veiculo, desc_veiculo) AS versions
    FROM (SELECT true AS is_new, * FROM (FROM after EXCEPT FROM before)
          UNION ALL SELECT false, * FROM (FROM before EXCEPT FROM after))
)
SELECT CASE WHEN versions = 2 THEN 'update' WHEN is_new THEN 'insert' ELSE 'delete' END AS change_type,
       * EXCLUDE (is_new, versions)
FROM differing
WHERE is_new OR versions = 1
