-- uses: champion_scores
SELECT model_version AS model_name, feed AS fold, requires_review AS y_true, review_score AS y_prob, flagged
FROM champion_scores JOIN valid_shipments USING (shipment_id)
WHERE feed = 'test'
