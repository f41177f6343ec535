WITH timely AS ${timely_passages}
SELECT plate, start_time, end_time, first_site, last_site, sightings
FROM (WITH passages AS (FROM timely) FROM ${vehicle_trips})
