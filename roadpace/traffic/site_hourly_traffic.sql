SELECT site_id, date_trunc('hour', seen_at) AS hour_start, count(*) AS detections, count(valid_speed) AS valid_speeds,
       avg(valid_speed) AS mean_speed, count(valid_speed) / sum(1 / valid_speed) AS harmonic_speed,
       quantile_cont(valid_speed, 0.85) AS p85_speed
FROM ${detections}
GROUP BY ALL
