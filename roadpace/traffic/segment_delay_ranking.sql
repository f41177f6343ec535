WITH delays AS (
    SELECT date_trunc('month', from_time)::DATE AS month_start, from_site, to_site, expected_seconds, count(*) AS legs,
           sum(greatest(micros - expected_seconds * 1000000, 0)) AS delay_micros
    FROM ${legs} JOIN ${site_roads} USING (from_site, to_site)
    WHERE plate <> '0000000' AND expected_seconds > 0
    GROUP BY ALL
)
SELECT month_start,
       (row_number() OVER (PARTITION BY month_start ORDER BY delay_micros DESC, from_site, to_site))::INTEGER
           AS delay_rank,
       from_site, to_site, legs, expected_seconds, delay_micros / 1e6 AS delay_seconds
FROM delays
QUALIFY delay_rank <= 20
