SELECT plate, count(*) AS jumps, count(DISTINCT to_time::DATE) AS jump_days, min(to_time) AS first_jump,
       max(to_time) AS last_jump, max(metres) AS max_metres
FROM ${steps} JOIN ${site_roads} USING (from_site, to_site)
WHERE metres * 18000 > micros
GROUP BY plate
HAVING jump_days >= 2
