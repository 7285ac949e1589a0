-- Files whose body equals an earlier file's, with the earliest such file.
WITH o AS (
  SELECT file_path, modified_at, body,
    first_value(file_path) OVER (PARTITION BY body ORDER BY modified_at, file_path) AS original_path
  FROM reading_files
)
SELECT file_path, modified_at, original_path FROM o WHERE file_path <> original_path
