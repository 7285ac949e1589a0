-- Each day's readings as published two days later and as they are now.
WITH f AS (
  SELECT file_path, modified_at, string_split(body, chr(10)) AS ls FROM reading_files
), l AS (
  SELECT file_path, modified_at, i::INTEGER AS line_no, regexp_replace(ls[i], chr(13) || '$', '') AS line
  FROM f, range(1, len(ls) + 1) AS t(i)
), d AS (
  SELECT *, string_split(line, ',') AS c FROM l WHERE line_no > 1 AND line <> ''
), typed AS (
  SELECT file_path, modified_at, line_no, line, c,
    CASE WHEN regexp_full_match(c[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(c[1], '%Y-%m-%d')::DATE END AS entry_date,
    CASE WHEN regexp_full_match(c[2], '[+-]?[0-9]+') THEN TRY_CAST(c[2] AS INTEGER) END AS buck_line_nbr,
    CASE WHEN regexp_full_match(c[3], '[+-]?[0-9]+') THEN TRY_CAST(c[3] AS INTEGER) END AS value1,
    CASE WHEN regexp_full_match(c[4], '[+-]?[0-9]+') THEN TRY_CAST(c[4] AS INTEGER) END AS value2,
    CASE WHEN regexp_full_match(c[5], '[+-]?[0-9]+') THEN TRY_CAST(c[5] AS INTEGER) END AS value3
  FROM d
), keyed AS (
  SELECT *, modified_at::DATE <= entry_date + 2 AS in_time FROM typed WHERE entry_date IS NOT NULL AND buck_line_nbr IS NOT NULL
), now AS (
  SELECT * FROM keyed
  QUALIFY row_number() OVER (PARTITION BY entry_date, buck_line_nbr ORDER BY modified_at DESC, file_path DESC, line_no DESC) = 1
), published AS (
  SELECT * FROM keyed WHERE in_time
  QUALIFY row_number() OVER (PARTITION BY entry_date, buck_line_nbr ORDER BY modified_at DESC, file_path DESC, line_no DESC) = 1
)
SELECT n.entry_date, count(p.line_no) AS published_lines, count(*) - count(p.line_no) AS added_lines,
  count(*) FILTER (WHERE p.line_no IS NOT NULL AND (n.value1 IS DISTINCT FROM p.value1 OR n.value2 IS DISTINCT FROM p.value2
    OR n.value3 IS DISTINCT FROM p.value3)) AS restated_lines,
  sum(p.value1)::BIGINT AS published_value1_sum, sum(n.value1)::BIGINT AS current_value1_sum
FROM now n LEFT JOIN published p USING (entry_date, buck_line_nbr) GROUP BY n.entry_date
