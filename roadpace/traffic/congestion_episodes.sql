WITH valid AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, seen_at) AS quarter FROM ${detections} WHERE valid_speed IS NOT NULL
),
slow AS (
    SELECT site_id, quarter,
           quarter - to_minutes(15 * row_number() OVER (PARTITION BY site_id ORDER BY quarter)) AS episode
    FROM valid
    GROUP BY site_id, quarter
    HAVING count(*) FILTER (speed < 25) > count(*) / 2
)
SELECT site_id, min(quarter) AS start_time, max(quarter) + INTERVAL 15 MINUTE AS end_time, count(*) AS detections,
       avg(speed) AS mean_speed
FROM valid JOIN slow USING (site_id, quarter)
GROUP BY site_id, episode
HAVING count(DISTINCT quarter) >= 2
