-- uses: champion_scores
SELECT shipment_id, feed, batch_no, review_score, flagged::INT AS requires_review, model_version
FROM champion_scores WHERE feed IS NOT NULL
