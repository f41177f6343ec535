WITH gaps AS (
    SELECT lane_id, hour(seen_at)::INTEGER AS hour_of_day,
           date_diff('microsecond', lag(seen_at) OVER (PARTITION BY lane_id ORDER BY seen_at), seen_at) / 1e6 AS gap
    FROM (SELECT DISTINCT id AS lane_id, datahorapassagem AS seen_at FROM passages JOIN lanes ON id = faixa_id)
    WHERE seen_at IS NOT NULL
)
SELECT lane_id, hour_of_day, count(*) AS headways, median(gap) AS median_seconds,
       avg((gap < 2)::INTEGER) AS close_share
FROM gaps
WHERE gap IS NOT NULL
GROUP BY ALL
