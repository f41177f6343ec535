WITH kept AS (SELECT id AS old_id, * EXCLUDE (id) FROM ${target_deduplication}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY old_id ORDER BY content) > 1 AS collides
    FROM (SELECT *, row(*COLUMNS(* EXCLUDE (old_id))) AS content FROM kept)
)
SELECT
    CASE
        WHEN collides THEN (SELECT max(id) FROM loaded_speeds)
            + row_number() OVER (PARTITION BY collides ORDER BY data_hora::DATE, placa_veiculo, content)
        ELSE old_id
    END AS id,
    * EXCLUDE (old_id, content, collides),
    old_id
FROM ranked
