SELECT shipment_id, outcome_id, reviewed_at, requires_review
FROM review_outcomes WHERE requires_review IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY reviewed_at DESC, outcome_id DESC) = 1
