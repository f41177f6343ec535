WITH counted AS (SELECT site_id, seen_at::DATE AS passage_day, count(*) AS n FROM ${detections} GROUP BY ALL),
checked AS (
    SELECT DISTINCT site_id, start::DATE AS passage_day, weeks::INTEGER AS weeks
    FROM counted, generate_series(DATE '2023-03-01', DATE '2023-06-02', INTERVAL 1 DAY) calendar(start),
         range(5) back(weeks)
),
levels AS (
    SELECT c.site_id, c.passage_day, max(coalesce(n, 0)) FILTER (weeks = 0) AS volume,
           median(coalesce(n, 0)) FILTER (weeks > 0) AS baseline
    FROM checked c LEFT JOIN counted v ON v.site_id = c.site_id AND v.passage_day = c.passage_day - 7 * weeks
    GROUP BY ALL
)
SELECT *, CASE WHEN volume > baseline THEN 'high' ELSE 'low' END AS direction
FROM levels
WHERE (volume - baseline) ** 2 > 9 * greatest(baseline, 1) AND abs(volume - baseline) > baseline / 2
