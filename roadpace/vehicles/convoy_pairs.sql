WITH seen AS MATERIALIZED ${vehicle_sightings},
meetings AS (
    SELECT a.plate AS plate_a, b.plate AS plate_b, a.site_id, least(a.seen_at, b.seen_at) AS met_at
    FROM seen a JOIN seen b ON a.site_id = b.site_id AND a.plate < b.plate
        AND b.seen_at BETWEEN a.seen_at - INTERVAL 3 SECOND AND a.seen_at + INTERVAL 3 SECOND
)
SELECT plate_a, plate_b, count(*) AS meetings, count(DISTINCT site_id) AS site_count,
       count(DISTINCT met_at::DATE) AS day_count, min(met_at) AS first_meeting, max(met_at) AS last_meeting
FROM meetings
GROUP BY ALL
HAVING site_count >= 3 AND day_count >= 3
