WITH times AS (
    SELECT equipamento_id AS device_id, datahorapassagem AS silent_from,
           lead(silent_from) OVER (PARTITION BY device_id ORDER BY silent_from) AS resumed
    FROM (SELECT DISTINCT equipamento_id, datahorapassagem FROM passages WHERE datahorapassagem IS NOT NULL)
),
latest AS (SELECT max(datahorapassagem) AS last_time FROM passages)
SELECT device_id, numeroserie, silent_from, coalesce(resumed, last_time) AS silent_until,
       date_diff('microsecond', silent_from, silent_until) / 1e6 AS silent_seconds, resumed IS NULL AS ongoing
FROM latest, times JOIN devices ON id = device_id
WHERE silent_seconds > 6 * 3600
