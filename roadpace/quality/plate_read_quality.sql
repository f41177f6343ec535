WITH graded AS (
    SELECT equipamento_id AS device_id, date_trunc('month', datahorapassagem)::DATE AS month_start,
           CASE WHEN coalesce(trim(placaveiculo, ' '), '') = '' THEN 'blank'
                WHEN placaveiculo = '0000000' THEN 'placeholder'
                WHEN regexp_full_match(placaveiculo, '[A-Z]{3}[0-9][A-Z0-9][0-9]{2}') THEN 'well_formed'
                WHEN regexp_full_match(regexp_replace(placaveiculo, '[ -]', '', 'g'),
                                       '[A-Za-z]{3}[0-9][A-Za-z0-9][0-9]{2}') THEN 'repairable'
                ELSE 'malformed' END AS grade
    FROM passages
    WHERE equipamento_id IS NOT NULL AND datahorapassagem IS NOT NULL
)
SELECT device_id, month_start, count(*) AS row_count, count(*) FILTER (grade = 'blank') AS blank,
       count(*) FILTER (grade = 'placeholder') AS placeholder, count(*) FILTER (grade = 'well_formed') AS well_formed,
       count(*) FILTER (grade = 'repairable') AS repairable, count(*) FILTER (grade = 'malformed') AS malformed,
       well_formed / row_count AS read_rate
FROM graded
GROUP BY device_id, month_start
