-- uses: weekly_rows
SELECT * FROM weekly_rows WHERE arrived_at AT TIME ZONE 'UTC' < batch_no + INTERVAL 7 DAY + INTERVAL 48 HOUR
