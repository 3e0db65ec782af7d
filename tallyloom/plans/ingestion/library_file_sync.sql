SELECT file_path, file_id, area, modified, n_bytes, sha256(payload) AS sha256 FROM {{current_uploads}}
