-- The dated live rows, with their week in the place of the batch number.
SELECT * REPLACE (date_trunc('week', event_time AT TIME ZONE 'UTC')::DATE AS batch_no)
FROM monitored_shipments WHERE event_time IS NOT NULL
