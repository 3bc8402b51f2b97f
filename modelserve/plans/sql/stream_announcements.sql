-- Announcement lines with cleaned path and parsed version, as replayed by a stream.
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
)
SELECT received_at, app, line, path,
       CASE WHEN regexp_full_match(tok, '[0-9]+') THEN TRY_CAST(tok AS INTEGER) END AS version
FROM token
