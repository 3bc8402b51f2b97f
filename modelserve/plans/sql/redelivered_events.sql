-- Events delivered more than once, with their number of copies.
SELECT event_id, min(app) AS app, min(occurred_at) AS occurred_at, CAST(count(*) AS BIGINT) AS copies
FROM pixel_events
GROUP BY event_id
HAVING count(*) > 1
