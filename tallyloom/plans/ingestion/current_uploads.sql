-- The valid upload of each path.
SELECT * FROM stored_files QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY modified DESC, file_id) = 1
