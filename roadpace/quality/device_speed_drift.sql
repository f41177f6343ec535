WITH valid AS (
    SELECT DISTINCT equipamento_id AS device_id, date_trunc('week', datahorapassagem)::DATE AS week_start,
           datahorapassagem, placaveiculo, velocidademedida AS speed
    FROM passages
    WHERE device_id IS NOT NULL AND week_start IS NOT NULL AND speed > 0 AND speed <= 400
),
weeks AS (SELECT device_id, week_start, count(*) AS readings, avg(speed) AS mean_speed FROM valid GROUP BY ALL)
SELECT w.*, avg(v.speed) AS baseline_speed, w.mean_speed / baseline_speed AS drift_ratio
FROM weeks w
LEFT JOIN valid v ON v.device_id = w.device_id AND v.week_start BETWEEN w.week_start - 28 AND w.week_start - 7
GROUP BY w.device_id, w.week_start, w.readings, w.mean_speed
