WITH pages AS (
    SELECT file_path, json_extract(try_cast(try(decode(payload)) AS JSON), '$.results[*]') AS results
    FROM {{current_uploads}} WHERE area = 'catalog'
), entries AS (
    SELECT file_path, generate_subscripts(results, 1)::INT AS entry_no, unnest(results) AS entry FROM pages
), files AS (
    SELECT file_path, entry_no, split_part(entry ->> '$.file.url', '/', 3) AS host,
           url_decode(regexp_extract(entry ->> '$.file.url', '://[^/]*([^?#]*)', 1)) AS remote_path,
           split_part(remote_path, '/', -1) AS file_name, try_cast(entry ->> '$.file.length' AS BIGINT) AS n_bytes,
           try_cast(entry ->> '$.modified' AS TIMESTAMPTZ) AS modified
    FROM entries
)
SELECT * FROM files WHERE starts_with(remote_path, '/library/receivables/FY 21') AND remote_path ILIKE '%.csv'
