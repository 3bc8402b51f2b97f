-- Every stored event row once, values unchanged.
SELECT event_id, app, device, occurred_at, received_at, r, g, b, label FROM pixel_events
