WITH spots AS (
    SELECT plate, seen_at, site_id, max(considered_speed) AS spot
    FROM ${site_readings}
    WHERE considered_speed BETWEEN 0 AND 400
    GROUP BY ALL
)
SELECT l.*, greatest(a.spot, b.spot) AS spot_speed, (spot_speed <= 60) IS TRUE AS missed_by_radars
FROM ${vehicle_legs} l
LEFT JOIN spots a ON a.plate = l.plate AND a.seen_at = from_time AND a.site_id = from_site
LEFT JOIN spots b ON b.plate = l.plate AND b.seen_at = to_time AND b.site_id = to_site
WHERE l.plate <> '0000000'
  AND metres * 60000 > date_diff('microsecond', from_time, to_time)
  AND metres * 18000 <= date_diff('microsecond', from_time, to_time)
