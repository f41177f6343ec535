WITH gaps AS (
    SELECT *, seen_at - lag(seen_at) OVER (PARTITION BY plate, site_id ORDER BY seen_at) AS gap
    FROM ${site_readings}
    WHERE trim(plate, ' ') <> ''
),
bursts AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 2 SECOND) OVER (PARTITION BY plate, site_id ORDER BY seen_at) AS burst
    FROM gaps
)
SELECT plate, site_id, min(seen_at) AS first_time, max(seen_at) AS last_time, count(*) AS row_count,
       count(DISTINCT lane_id) AS lane_count, max(speed) FILTER (speed BETWEEN 0 AND 400) AS max_speed
FROM bursts
GROUP BY plate, site_id, burst
