WITH split AS (
    SELECT line_id,
           [CASE WHEN field ^@ '"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^;"]*);', 1)] AS f
    FROM snapshot_lines
    WHERE regexp_full_match(line_text || ';', '(("([^"]|"")*"|[^;"]*);){16}')
),
typed AS (
    SELECT line_id, TRY_CAST(f[1] AS BIGINT) AS id, TRY_CAST(f[2] AS TIMESTAMP) AS data_hora, f[3] AS placa_veiculo,
           TRY_CAST(f[4] AS DOUBLE) AS velocidade_medida, f[5] AS latitude, f[6] AS longitude, f[7] AS numero_serie,
           f[8] AS bairro, f[9] AS regiao, TRY_CAST(f[10] AS INTEGER) AS cod_veiculo, f[11] AS desc_veiculo,
           TRY_CAST(f[12] AS BIGINT) AS contador, TRY_CAST(f[13] AS DECIMAL(12, 3)) AS distancia,
           TRY_CAST(f[14] AS BIGINT) AS tempo, TRY_CAST(f[15] AS DOUBLE) AS velocidade_media, f[16] AS hora_minuto
    FROM split
    WHERE list_bool_and([regexp_full_match(f[i], '-?[0-9]+') FOR i IN [1, 10, 12, 14]])
      AND list_bool_and([regexp_full_match(f[i], '-?[0-9]+(\.[0-9]+)?') FOR i IN [4, 15]])
      AND regexp_full_match(f[13], '-?[0-9]+(\.[0-9]{1,3})?')
      AND regexp_full_match(f[2], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
      AND NOT f[2] ^@ '0000'
),
ok AS (
    SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL AND isfinite(velocidade_medida) AND isfinite(velocidade_media)
)
SELECT line_id, file_name,
       CASE WHEN coalesce(line_text, '') = '' THEN 'blank'
            WHEN line_text = 'id;data_hora;placa_veiculo;velocidade_medida;latitude;longitude;numero_serie;bairro;'
                || 'regiao;cod_veiculo;desc_veiculo;contador;distancia;tempo;velocidade_media;hora_minuto' THEN 'header'
            WHEN ok.id IS NOT NULL THEN 'ok' ELSE 'bad' END AS status,
       ok.* EXCLUDE (line_id)
FROM snapshot_lines LEFT JOIN ok USING (line_id)
