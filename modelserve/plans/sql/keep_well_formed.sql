-- Uploaded CSV rows with exactly three fields.
WITH body AS (
    SELECT file_path, line_no, line,
           regexp_replace(regexp_replace(line, '\r$', ''), ',+$', '') AS b
    FROM event_csv_lines
), split AS (
    SELECT file_path, line_no, line,
           CASE WHEN b = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(b, ',') END AS fields
    FROM body
)
SELECT file_path, line_no, fields FROM split WHERE line_no > 1 AND len(fields) = 3
