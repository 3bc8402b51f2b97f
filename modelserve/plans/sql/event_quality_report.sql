-- Per app, counts of repeated, incomplete, out-of-range, unlabelled, oddly labelled and late rows.
SELECT app,
       CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(DISTINCT event_id) AS BIGINT) AS distinct_events,
       CAST(count(*) - count(DISTINCT event_id) AS BIGINT) AS repeated_rows,
       CAST(sum(CASE WHEN r IS NULL OR g IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_feature_rows,
       CAST(sum(CASE WHEN (r IS NOT NULL AND (r < 0 OR r > 255)) OR (g IS NOT NULL AND (g < 0 OR g > 255))
                       OR (b IS NOT NULL AND (b < 0 OR b > 255)) THEN 1 ELSE 0 END) AS BIGINT) AS out_of_range_rows,
       CAST(sum(CASE WHEN label IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_label_rows,
       CAST(sum(CASE WHEN label IS NOT NULL AND label NOT IN (1, -1) THEN 1 ELSE 0 END) AS BIGINT) AS odd_label_rows,
       CAST(sum(CASE WHEN epoch_us(received_at) - epoch_us(occurred_at) > 3600000000 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows
FROM pixel_events
GROUP BY app
