WITH before AS (SELECT id, data_hora::DATE AS load_day, distancia FROM loaded_speeds),
fresh AS MATERIALIZED (
    SELECT (SELECT max(id) FROM before) + row_number() OVER (ORDER BY data_hora::DATE, placa_veiculo, speeds) AS id,
           data_hora::DATE AS load_day, distancia
    FROM ${average_speed_daily} speeds
    WHERE data_hora::DATE IN (SELECT load_day FROM before)
),
after AS (
    SELECT true AS replaced, * FROM fresh
    UNION ALL SELECT false, * FROM before WHERE load_day NOT IN (SELECT load_day FROM fresh)
)
SELECT load_day, replaced, (SELECT count(*) FROM before WHERE before.load_day = after.load_day) AS rows_before,
       count(*) AS rows_after, min(id) AS min_id, max(id) AS max_id, sum(distancia)::DECIMAL(22, 3) AS total_km
FROM after
GROUP BY load_day, replaced
