WITH numbered AS (
    SELECT row_number() OVER () AS row_no,
           * REPLACE (nullif(velocidademedida, 'NaN') AS velocidademedida,
                      nullif(velocidadeconsiderada, 'NaN') AS velocidadeconsiderada)
    FROM ${extract_passages}
),
flags AS (SELECT row_no, passage_day, COLUMNS(* EXCLUDE (row_no, passage_day)) IS NULL FROM numbered),
cells AS (
    SELECT *, count_if(is_null) OVER (PARTITION BY row_no) AS nulls_in_row
    FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (row_no, passage_day)) INTO NAME column_name VALUE is_null)
)
SELECT passage_day, column_name, count(*) AS row_count, count(*) FILTER (is_null) AS null_rows,
       count(*) FILTER (is_null AND nulls_in_row = 1) AS sole_null_rows, null_rows / row_count AS null_share
FROM cells
GROUP BY passage_day, column_name
