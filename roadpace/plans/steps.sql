SELECT *, date_diff('microsecond', from_time, to_time) AS micros, micros / 1e6 AS travel_seconds
FROM (
    SELECT plate, lag(seen_at) OVER track AS from_time, lag(site_id) OVER track AS from_site,
           seen_at AS to_time, site_id AS to_site
    FROM ${sightings}
    WINDOW track AS (PARTITION BY plate ORDER BY seen_at, site_id)
)
