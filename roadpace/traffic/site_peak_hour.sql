WITH quarters AS (
    SELECT site_id, seen_at::DATE AS passage_day, time_bucket(INTERVAL 15 MINUTE, seen_at) AS quarter, count(*) AS n
    FROM ${detections}
    GROUP BY ALL
),
days AS (SELECT site_id, passage_day, sum(n)::BIGINT AS day_volume FROM quarters GROUP BY ALL),
candidates AS (SELECT days.*, passage_day + to_minutes(15 * i) AS peak_start FROM days, range(93) starts(i))
SELECT site_id, passage_day, day_volume, peak_start, sum(n)::BIGINT AS peak_volume, sum(n) / (4 * max(n)) AS peak_factor
FROM candidates JOIN quarters USING (site_id, passage_day)
WHERE quarter >= peak_start AND quarter < peak_start + INTERVAL 1 HOUR
GROUP BY site_id, passage_day, day_volume, peak_start
QUALIFY row_number() OVER (PARTITION BY site_id, passage_day ORDER BY sum(n) DESC, peak_start) = 1
