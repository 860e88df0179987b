-- uses: valid_shipments
SELECT shipment_id, generation_period, requires_review,
       CASE generation_period WHEN 2 THEN 'val' WHEN 3 THEN 'test' ELSE 'train' END AS fold
FROM valid_shipments
WHERE generation_period <= 3
