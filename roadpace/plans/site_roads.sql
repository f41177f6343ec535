SELECT a.id AS from_site, b.id AS to_site, metres, expected_seconds
FROM ${road_distances}
JOIN sites a ON replace(a.latitude, ',', '.') = from_latitude AND replace(a.longitude, ',', '.') = from_longitude
JOIN sites b ON replace(b.latitude, ',', '.') = to_latitude AND replace(b.longitude, ',', '.') = to_longitude
