-- The registry: first announcement of each (app, version).
WITH cleaned AS (
    SELECT received_at, app, line,
           regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS path
    FROM model_announcements
), named AS (
    SELECT *, regexp_replace(split_part(regexp_replace(path, '^.*/', ''), '.', 1), '_+$', '') AS stem
    FROM cleaned
), token AS (
    SELECT *, CASE WHEN position('_' IN stem) > 0 THEN regexp_extract(stem, '_([^_]*)$', 1) ELSE stem END AS tok
    FROM named
), parsed AS (
    SELECT received_at, app, line, path,
           CASE WHEN regexp_full_match(tok, '[0-9]+') THEN TRY_CAST(tok AS INTEGER) END AS version
    FROM token
), registry AS (
    SELECT app, version, app || '_' || CAST(version AS VARCHAR) AS model_id, path, received_at AS active_from
    FROM (
        SELECT *, row_number() OVER (PARTITION BY app, version ORDER BY received_at, path) AS rn
        FROM parsed WHERE version IS NOT NULL
    ) WHERE rn = 1
)
SELECT app, version, model_id, path, active_from FROM registry
