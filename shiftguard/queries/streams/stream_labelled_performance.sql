-- uses: champion_scores, review_outcome_upsert
SELECT feed, count(*) AS n_rows, count(*) - count(requires_review) AS n_waiting,
       count(*) FILTER (flagged AND requires_review = 1) AS true_positives,
       count(*) FILTER (flagged AND requires_review = 0) AS false_positives,
       count(*) FILTER (NOT flagged AND requires_review = 1) AS false_negatives,
       count(*) FILTER (NOT flagged AND requires_review = 0) AS true_negatives
FROM champion_scores LEFT JOIN review_outcome_upsert USING (shipment_id)
WHERE feed IS NOT NULL
GROUP BY feed
