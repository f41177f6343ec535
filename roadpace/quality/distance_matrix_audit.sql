WITH pairs AS (
    SELECT latitudebase, longitudebase, latitudecomparacao, longitudecomparacao, count(*) AS row_count,
           min(distanciavalor) AS metres, max(distanciavalor) AS max_metres,
           count(DISTINCT distanciavalor) > 1 AS conflicting
    FROM site_distances
    WHERE COLUMNS('^(latitude|longitude)') IS NOT NULL
    GROUP BY ALL
)
SELECT a.*, b.metres AS reverse_metres
FROM pairs a
LEFT JOIN pairs b ON b.latitudebase = a.latitudecomparacao AND b.longitudebase = a.longitudecomparacao
    AND b.latitudecomparacao = a.latitudebase AND b.longitudecomparacao = a.longitudebase
