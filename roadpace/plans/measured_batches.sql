-- Over `batched`: the passages of repeated plates, measured by the original method.
SELECT *,
       CASE WHEN metres IS NULL THEN 'no_distance' WHEN metres = 0 THEN 'zero_distance'
            WHEN velocidade_medida > 400 THEN 'over_400' WHEN tempo = 0 THEN 'zero_time' END AS reason
FROM (
    SELECT s.*,
           coalesce(date_diff('microsecond', previous_time, data_hora),
                    date_diff('microsecond', data_hora, next_time)) // 1000000 AS tempo,
           ahead.metres AS forward_metres, back.metres AS backward_metres,
           coalesce(ahead.metres, back.metres) AS metres
    FROM ${sequenced_batches} s
    LEFT JOIN ${road_distances} ahead ON ahead.from_latitude = latitude AND ahead.from_longitude = longitude
        AND ahead.to_latitude = next_latitude AND ahead.to_longitude = next_longitude
    LEFT JOIN ${road_distances} back ON back.from_latitude = latitude AND back.from_longitude = longitude
        AND back.to_latitude = previous_latitude AND back.to_longitude = previous_longitude
    WHERE contador > 1
)
