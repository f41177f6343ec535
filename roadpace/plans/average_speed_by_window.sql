WITH batched AS (SELECT DISTINCT *, time_bucket(INTERVAL 12 HOUR, data_hora) AS batch_start FROM ${complete_passages}),
measured AS ${measured_batches}
SELECT * FROM ${speed_rows}
