SELECT data_hora::DATE AS passage_day, placa_veiculo, count(*) AS contador,
       count(DISTINCT (latitude, longitude)) AS places, min(data_hora) AS first_time, max(data_hora) AS last_time
FROM ${clean_passages}
GROUP BY ALL
HAVING count(*) > 1
