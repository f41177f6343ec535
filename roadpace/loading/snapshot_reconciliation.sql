WITH archived AS MATERIALIZED ${archived_speeds},
loaded AS (SELECT * EXCLUDE (id) FROM loaded_speeds),
sides AS (
    SELECT data_hora, 'snapshot' AS side FROM archived
    UNION ALL SELECT data_hora, 'target' FROM loaded
    UNION ALL SELECT data_hora, 'both' FROM (FROM archived INTERSECT ALL FROM loaded)
)
SELECT data_hora::DATE AS load_day, count(*) FILTER (side = 'snapshot') AS snapshot_rows,
       count(*) FILTER (side = 'target') AS target_rows, count(*) FILTER (side = 'both') AS matched_rows,
       snapshot_rows - matched_rows AS only_snapshot, target_rows - matched_rows AS only_target
FROM sides
GROUP BY load_day
