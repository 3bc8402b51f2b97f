-- Per app and UTC day of event time, how the labels split.
SELECT app,
       CAST(to_timestamp(floor(epoch_us(occurred_at) / 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS event_day,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS BIGINT) AS positives,
       CAST(sum(CASE WHEN label = -1 THEN 1 ELSE 0 END) AS BIGINT) AS negatives,
       CAST(sum(CASE WHEN label IS NOT NULL AND label NOT IN (1, -1) THEN 1 ELSE 0 END) AS BIGINT) AS other_labels,
       CAST(sum(CASE WHEN label IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unlabelled,
       CASE WHEN sum(CASE WHEN label IN (1, -1) THEN 1 ELSE 0 END) > 0
            THEN sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) * 1.0 / sum(CASE WHEN label IN (1, -1) THEN 1 ELSE 0 END)
       END AS positive_share
FROM pixel_events
GROUP BY 1, 2
