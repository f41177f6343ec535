WITH driven AS MATERIALIZED (
    SELECT *, isodow(from_time) >= 6 AS weekend, hour(from_time) AS start_hour FROM ${legs} WHERE plate <> '0000000'
),
caught AS MATERIALIZED (
    SELECT DISTINCT report_id, driven.*
    FROM driven JOIN incident_reports ON site_id = from_site AND from_time BETWEEN reported_from AND reported_until
),
usual AS (
    SELECT from_site, to_site, weekend, start_hour, median(travel_seconds) AS usual_seconds
    FROM (FROM driven EXCEPT SELECT * EXCLUDE (report_id) FROM caught)
    GROUP BY ALL
)
SELECT report_id, count(plate) AS legs, count(DISTINCT plate) AS plates, count(usual_seconds) AS compared_legs,
       sum(travel_seconds - usual_seconds) AS delay_seconds,
       sum(travel_seconds) FILTER (usual_seconds IS NOT NULL) / sum(usual_seconds) AS slowdown
FROM (SELECT DISTINCT report_id FROM incident_reports)
LEFT JOIN caught USING (report_id)
LEFT JOIN usual USING (from_site, to_site, weekend, start_hour)
GROUP BY report_id
