WITH moving AS (SELECT plate, trip_no FROM ${trip_steps} GROUP BY ALL HAVING count(DISTINCT to_site) > 1)
SELECT a.regiao_id AS from_region, b.regiao_id AS to_region, hour(start_time)::INTEGER AS start_hour,
       count(*) AS trips, count(DISTINCT plate) AS plates,
       avg(date_diff('microsecond', start_time, end_time)) / 1e6 AS mean_seconds
FROM ${vehicle_trips} JOIN moving USING (plate, trip_no)
LEFT JOIN sites a ON a.id = first_site
LEFT JOIN sites b ON b.id = last_site
WHERE plate <> '0000000'
GROUP BY ALL
