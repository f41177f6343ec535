WITH months AS (
    SELECT plate, date_trunc('month', seen_at)::DATE AS month_start,
           count(DISTINCT seen_at::DATE)::INTEGER AS active_days, count(*) AS n
    FROM ${vehicle_sightings}
    GROUP BY ALL
)
SELECT month_start, active_days, count(*) AS plates, count(*) FILTER (month_no = 1) AS new_plates,
       sum(n)::BIGINT AS sightings, sum(n) / sum(sum(n)) OVER (PARTITION BY month_start) AS traffic_share
FROM (SELECT *, row_number() OVER (PARTITION BY plate ORDER BY month_start) AS month_no FROM months)
GROUP BY month_start, active_days
