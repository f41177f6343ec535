SELECT *, p95_seconds / median_seconds AS reliability_ratio
FROM (
    SELECT from_site, to_site, isodow(from_time) >= 6 AS weekend, hour(from_time)::INTEGER AS start_hour,
           count(*) AS legs, avg(travel_seconds) AS mean_seconds, median(travel_seconds) AS median_seconds,
           quantile_cont(travel_seconds, 0.95) AS p95_seconds
    FROM ${legs}
    WHERE plate <> '0000000'
    GROUP BY ALL
)
