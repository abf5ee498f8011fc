SELECT file_name AS file_path, * EXCLUDE (row_id, file_name) FROM new_exports
