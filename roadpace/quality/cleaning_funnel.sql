WITH source AS (
    SELECT datahorapassagem::DATE AS passage_day, count(*) AS source_rows,
           count(*) FILTER (datahorapassagem::TIME > TIME '23:59:59') AS last_second,
           count(*) FILTER ((datahorapassagem::TIME > TIME '23:59:59') IS NOT TRUE
                            AND coalesce(trim(placaveiculo, ' '), '') = '') AS blank_plate
    FROM passages GROUP BY ALL
),
complete AS (
    SELECT data_hora::DATE AS passage_day, count(*) AS n FROM ${complete_passages}
    WHERE data_hora::TIME <= TIME '23:59:59' GROUP BY ALL
),
clean AS (SELECT data_hora::DATE AS passage_day, count(*) AS n FROM ${clean_passages} GROUP BY ALL),
repeated AS (SELECT data_hora::DATE AS passage_day, coalesce(reason, 'output') AS outcome FROM ${measured_days})
SELECT passage_day, source_rows, last_second, blank_plate,
       source_rows - last_second - blank_plate - coalesce(complete.n, 0) AS incomplete,
       coalesce(complete.n - clean.n, 0) AS duplicates, coalesce(clean.n, 0) - count(outcome) AS seen_once,
       count(*) FILTER (outcome = 'no_distance') AS no_distance,
       count(*) FILTER (outcome = 'zero_distance') AS zero_distance,
       count(*) FILTER (outcome = 'over_400') AS over_400, count(*) FILTER (outcome = 'zero_time') AS zero_time,
       count(*) FILTER (outcome = 'output') AS output_rows
FROM source
LEFT JOIN complete USING (passage_day) LEFT JOIN clean USING (passage_day) LEFT JOIN repeated USING (passage_day)
GROUP BY passage_day, source_rows, last_second, blank_plate, complete.n, clean.n
