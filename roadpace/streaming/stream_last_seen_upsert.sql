SELECT plate, min(seen_at) AS first_time, first(site_id ORDER BY seen_at, site_id) AS first_site,
       max(seen_at) AS last_time, last(site_id ORDER BY seen_at, site_id) AS last_site
FROM ${sightings}
GROUP BY plate
