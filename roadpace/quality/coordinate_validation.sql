SELECT *,
       CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
            WHEN NOT (regexp_full_match(trim(latitude, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
                      AND regexp_full_match(trim(longitude, ' '), '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'not_numeric'
            WHEN abs(latitude::DOUBLE) > 90 OR abs(longitude::DOUBLE) > 180 THEN 'out_of_range'
            WHEN NOT EXISTS (FROM site_distances WHERE latitudebase = latitude AND longitudebase = longitude)
                THEN 'not_in_matrix'
            ELSE 'ok' END AS status,
       (SELECT count(*) FROM passages JOIN lanes ON id = faixa_id WHERE local_id = site_id) AS passage_rows
FROM (SELECT id, replace(latitude, ',', '.'), replace(longitude, ',', '.') FROM sites) s(site_id, latitude, longitude)
