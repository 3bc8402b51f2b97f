-- Greatest distance between each feature's distributions before and after a version's announcement.
WITH cleaned AS (
    SELECT received_at, app, regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS path
    FROM model_announcements
), named AS (
    SELECT *, regexp_replace(split_part(regexp_replace(path, '^.*/', ''), '.', 1), '_+$', '') AS stem
    FROM cleaned
), parsed AS (
    SELECT received_at, app, regexp_extract(stem, '([^_]*)$', 1) AS tok FROM named
), registry AS (
    SELECT app, TRY_CAST(tok AS INTEGER) AS version, min(received_at) AS active_from
    FROM parsed
    WHERE regexp_full_match(tok, '[0-9]+') AND TRY_CAST(tok AS INTEGER) IS NOT NULL
    GROUP BY ALL
), features AS (
    UNPIVOT (SELECT app, received_at, r, g, b FROM pixel_events) ON r, g, b INTO NAME feature VALUE v
), sides AS (
    SELECT app, version, feature, v,
           count(*) FILTER (received_at < active_from) AS before,
           count(*) FILTER (received_at >= active_from) AS after
    FROM registry JOIN features USING (app)
    GROUP BY ALL
), running AS (
    SELECT *, sum(before) OVER up_to AS b, sum(after) OVER up_to AS a,
           sum(before) OVER one AS rows_before, sum(after) OVER one AS rows_after
    FROM sides
    WINDOW one AS (PARTITION BY app, version, feature),
           up_to AS (PARTITION BY app, version, feature ORDER BY v)
)
SELECT app, version, app || '_' || CAST(version AS VARCHAR) AS model_id, feature,
       CAST(any_value(rows_before) AS BIGINT) AS rows_before,
       CAST(any_value(rows_after) AS BIGINT) AS rows_after,
       max(abs(b / rows_before - a / rows_after)) AS shift
FROM running
WHERE rows_before > 0 AND rows_after > 0
GROUP BY app, version, feature
