WITH batched AS (SELECT DISTINCT *, data_hora::DATE AS batch_start FROM ${complete_passages}),
measured AS (
    SELECT s.*, date_diff('microsecond', previous_time, data_hora) // 1000000 AS tempo,
           coalesce(driven.metres, back.metres) AS metres
    FROM ${sequenced_batches} s
    LEFT JOIN ${road_distances} driven ON driven.to_latitude = latitude AND driven.to_longitude = longitude
        AND driven.from_latitude = previous_latitude AND driven.from_longitude = previous_longitude
    LEFT JOIN ${road_distances} back ON back.from_latitude = latitude AND back.from_longitude = longitude
        AND back.to_latitude = previous_latitude AND back.to_longitude = previous_longitude
)
SELECT * EXCLUDE (batch_start) FROM ${speed_rows}
