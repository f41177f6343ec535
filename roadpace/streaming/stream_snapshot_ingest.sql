SELECT file_name, count(*) FILTER (status = 'ok') AS ok_lines, count(*) FILTER (status = 'bad') AS bad_lines,
       count(*) FILTER (status IN ('header', 'blank')) AS skipped_lines, min(data_hora) AS first_time,
       max(data_hora) AS last_time
FROM ${snapshot_import}
GROUP BY file_name
