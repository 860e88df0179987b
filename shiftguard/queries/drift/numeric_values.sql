-- uses: champion_scores
-- The numeric features and the score of every compared row; the reference has no feed.
SELECT feed, batch_no, feature, x IS NULL OR isnan(x) AS missing, if(isfinite(x), x, NULL) AS value
FROM champion_contributions JOIN compared_rows USING (row_no)
WHERE kind = 'numeric' AND feature NOT IN ('log_declared_value', 'is_off_hours')
UNION ALL
SELECT feed, batch_no, 'review_score', false, review_score FROM champion_scores
