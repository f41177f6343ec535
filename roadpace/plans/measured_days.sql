WITH batched AS (SELECT *, data_hora::DATE::TIMESTAMP AS batch_start FROM ${clean_passages})
SELECT * FROM ${measured_batches}
