WITH offences AS MATERIALIZED (
    SELECT plate, seen_at, site_id, max(considered_speed) AS speed
    FROM ${site_readings}
    WHERE trim(plate, ' ') <> '' AND plate <> '0000000' AND considered_speed > 60 AND considered_speed <= 400
    GROUP BY ALL
),
counted AS (
    SELECT o.*, count(*) AS recent
    FROM offences o
    JOIN offences e ON e.plate = o.plate AND e.seen_at > o.seen_at - INTERVAL 30 DAY AND e.seen_at <= o.seen_at
    GROUP BY ALL
)
SELECT plate, count(*) AS offences, max(recent) AS worst_30_days, min(seen_at) FILTER (recent >= 3) AS first_reached,
       max(speed) AS top_speed
FROM counted
GROUP BY plate
HAVING max(recent) >= 3
