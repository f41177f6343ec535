WITH counted AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY plate, seen_at::DATE) AS that_day
    FROM ${vehicle_sightings}
    WHERE length(plate) = 7
),
near AS (
    SELECT s.plate, s.seen_at, s.site_id, c.plate AS candidate,
           abs(date_diff('microsecond', s.seen_at, c.seen_at)) / 1e6 AS apart
    FROM counted s JOIN counted c ON c.seen_at::DATE = s.seen_at::DATE
    WHERE s.that_day = 1 AND c.that_day > 1 AND apart <= 600
      AND len([i FOR i IN [1, 2, 3, 4, 5, 6, 7] IF s.plate[i] <> c.plate[i]]) = 1
)
SELECT plate, seen_at, site_id, first(candidate ORDER BY apart, candidate) AS best_plate, min(apart) AS seconds_apart,
       count(DISTINCT candidate) AS candidates
FROM near
GROUP BY ALL
