WITH delivered AS (
    SELECT equipamento_id AS device_id, date_diff('microsecond', datahorapassagem, datahorarecebimento) / 1e6 AS lag,
           datahorapassagem < max(datahorapassagem) OVER (
               PARTITION BY equipamento_id ORDER BY datahorarecebimento
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS overtaken
    FROM passages
    WHERE equipamento_id IS NOT NULL AND datahorapassagem IS NOT NULL AND datahorarecebimento IS NOT NULL
)
SELECT device_id, count(*) AS row_count, quantile_cont(lag, 0.5) AS median_lag, quantile_cont(lag, 0.95) AS p95_lag,
       max(lag) AS max_lag, count(*) FILTER (lag > 86400) AS over_one_day, count(*) FILTER (overtaken) AS out_of_order
FROM delivered
GROUP BY ALL
