WITH minutes AS (
    SELECT regiao, isodow(data_hora) >= 6 AS weekend, strftime(data_hora, '%H:%M') AS label,
           hour(data_hora) * 60 + minute(data_hora) AS minute_no, count(*) AS n, median(velocidade_media) AS speed
    FROM (SELECT DISTINCT * EXCLUDE (id) FROM loaded_speeds)
    GROUP BY ALL
)
SELECT regiao, weekend, m.label AS hora_minuto, m.n AS row_count, m.speed AS median_speed,
       sum(near.speed * near.n) / sum(near.n) AS smoothed_speed
FROM minutes m JOIN minutes near USING (regiao, weekend)
WHERE least(abs(m.minute_no - near.minute_no), 1440 - abs(m.minute_no - near.minute_no)) <= 7
GROUP BY ALL
