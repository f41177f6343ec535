SELECT site_id, count(*) AS points, max(x) AS max_volume,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS free_speed,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope
FROM (
    SELECT site_id, count(*) AS x, avg(valid_speed) AS y
    FROM ${detections}
    WHERE valid_speed IS NOT NULL
    GROUP BY site_id, date_trunc('hour', seen_at)
)
GROUP BY site_id
