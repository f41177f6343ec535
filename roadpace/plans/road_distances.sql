SELECT latitudebase AS from_latitude, longitudebase AS from_longitude,
       latitudecomparacao AS to_latitude, longitudecomparacao AS to_longitude,
       min(distanciavalor) AS metres, min(duracaovalor) AS expected_seconds
FROM site_distances
WHERE COLUMNS('^(latitude|longitude)') IS NOT NULL
GROUP BY ALL
