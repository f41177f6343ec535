SELECT * EXCLUDE (line_id, file_name, status, id) FROM ${snapshot_import} WHERE status = 'ok'
