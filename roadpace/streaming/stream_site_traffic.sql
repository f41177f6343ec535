WITH timely AS ${timely_passages}
SELECT site_id, time_bucket(INTERVAL 5 MINUTE, seen_at) - to_minutes(5 * i) AS window_start,
       window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS detections, avg(valid_speed) AS mean_speed
FROM (WITH passages AS (FROM timely) FROM ${detections}), range(3) steps_back(i)
GROUP BY ALL
