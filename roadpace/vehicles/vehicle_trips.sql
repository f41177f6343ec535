SELECT plate, trip_no, min(to_time) AS start_time, max(to_time) AS end_time,
       first(to_site ORDER BY to_time, to_site) AS first_site, last(to_site ORDER BY to_time, to_site) AS last_site,
       count(*) AS sightings, coalesce(sum(metres) FILTER (continues), 0)::BIGINT AS known_metres,
       count(*) FILTER (continues AND metres IS NULL) AS unknown_steps
FROM ${trip_steps} LEFT JOIN ${site_roads} USING (from_site, to_site)
GROUP BY ALL
