SELECT *, CASE WHEN speed > 0 AND speed <= 400 THEN speed END AS valid_speed
FROM (SELECT DISTINCT site_id, seen_at, plate, lane_id, speed FROM ${site_readings})
