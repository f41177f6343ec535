SELECT failed.*, back.metres IS NOT NULL AS reverse_known
FROM (
    SELECT latitude AS from_latitude, longitude AS from_longitude, next_latitude AS to_latitude,
           next_longitude AS to_longitude, count(*) AS lookups, count(DISTINCT placa_veiculo) AS plates
    FROM ${measured_days}
    WHERE next_time IS NOT NULL AND forward_metres IS NULL
    GROUP BY ALL
) failed
LEFT JOIN ${road_distances} back
    ON back.from_latitude = failed.to_latitude AND back.from_longitude = failed.to_longitude
    AND back.to_latitude = failed.from_latitude AND back.to_longitude = failed.from_longitude
