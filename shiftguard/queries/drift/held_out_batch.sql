-- uses: valid_shipments
-- The test fold as one live batch.
SELECT * EXCLUDE (requires_review, log_declared_value, is_off_hours), 'test' AS feed, 0 AS batch_no
FROM valid_shipments WHERE generation_period = 3
