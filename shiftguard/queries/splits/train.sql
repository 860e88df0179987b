-- uses: valid_shipments
SELECT * FROM valid_shipments WHERE generation_period <= 1
