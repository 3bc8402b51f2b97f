-- Per app, the accuracy of always answering the more common label.
WITH c AS (
    SELECT app, count(*) AS events,
           sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
           sum(CASE WHEN label = -1 THEN 1 ELSE 0 END) AS neg
    FROM pixel_events WHERE label IS NOT NULL GROUP BY app
)
SELECT app, CAST(events AS BIGINT) AS events,
       CASE WHEN pos > neg THEN 1 ELSE -1 END AS majority_label,
       CAST(CASE WHEN pos > neg THEN pos ELSE neg END AS DOUBLE) / events AS baseline_accuracy
FROM c
