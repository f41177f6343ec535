WITH paths AS (
    SELECT plate, list(to_site ORDER BY to_time, to_site) AS visits
    FROM ${trip_steps}
    WHERE plate <> '0000000' AND (NOT continues OR from_site <> to_site)
    GROUP BY plate, trip_no
),
driven AS (
    SELECT plate, route_length,
           unnest([visits[i:i + route_length - 1] FOR i IN range(1, len(visits) - route_length + 2)]) AS sites
    FROM paths, (VALUES (3), (4), (5)) lengths(route_length)
)
SELECT route_length,
       (row_number() OVER (PARTITION BY route_length ORDER BY count(*) DESC, sites))::INTEGER AS route_rank,
       array_to_string(sites, '>') AS route, count(*) AS occurrences, count(DISTINCT plate) AS plates
FROM driven
GROUP BY route_length, sites
QUALIFY route_rank <= 50
