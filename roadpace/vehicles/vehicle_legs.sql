SELECT plate, from_time, from_site, to_time, to_site, travel_seconds, metres,
       metres / travel_seconds * 3.6 AS speed_kmh
FROM ${legs} LEFT JOIN ${site_roads} USING (from_site, to_site)
