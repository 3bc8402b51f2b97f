-- Distinct uploaded lines that cannot become events, with the reason.
WITH body AS (
    SELECT file_path, line_no, line,
           regexp_replace(regexp_replace(line, '\r$', ''), ',+$', '') AS b
    FROM event_csv_lines
), split AS (
    SELECT file_path, line_no, line,
           CASE WHEN b = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(b, ',') END AS fields
    FROM body
), headers AS (
    SELECT file_path, names,
           len(list_filter(names, lambda x: x = 'G')) = 1 AND len(list_filter(names, lambda x: x = 'R')) = 1
               AND len(list_filter(names, lambda x: x = 'Y')) = 1 AS header_ok,
           list_position(names, 'G') AS g_pos, list_position(names, 'R') AS r_pos, list_position(names, 'Y') AS y_pos
    FROM (
        SELECT DISTINCT file_path,
               list_transform(string_split(line, ','), lambda x: upper(regexp_replace(x, '[\s"\x{FEFF}]', '', 'g'))) AS names
        FROM event_csv_lines WHERE line_no = 1
    )
), distinct_lines AS (
    SELECT DISTINCT file_path, line_no, line, fields FROM split WHERE line_no > 1
), bound AS (
    SELECT d.file_path, d.line_no, d.line, d.fields, coalesce(h.header_ok, false) AS header_ok,
           CASE WHEN regexp_full_match(trim(d.fields[h.g_pos]), '[+-]?[0-9]+') THEN TRY_CAST(trim(d.fields[h.g_pos]) AS INTEGER) END AS g,
           CASE WHEN regexp_full_match(trim(d.fields[h.r_pos]), '[+-]?[0-9]+') THEN TRY_CAST(trim(d.fields[h.r_pos]) AS INTEGER) END AS r,
           CASE WHEN regexp_full_match(trim(d.fields[h.y_pos]), '[+-]?[0-9]+') THEN TRY_CAST(trim(d.fields[h.y_pos]) AS INTEGER) END AS label
    FROM distinct_lines d LEFT JOIN headers h ON d.file_path = h.file_path
), judged AS (
    SELECT *, CASE WHEN NOT header_ok THEN 'bad_header'
                   WHEN len(fields) <> 3 THEN 'field_count'
                   WHEN g IS NULL OR r IS NULL OR label IS NULL THEN 'bad_value' END AS reason
    FROM bound
)
SELECT file_path, line_no, line, reason FROM judged WHERE reason IS NOT NULL
