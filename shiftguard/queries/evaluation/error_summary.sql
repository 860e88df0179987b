-- uses: judged_predictions
SELECT model_name, fold, count(*) FILTER (outcome = 'fp') AS n_false_positives,
       count(*) FILTER (outcome = 'fn') AS n_false_negatives, count(*) FILTER (outcome IN ('tp', 'tn')) AS n_correct,
       avg(y_prob) FILTER (outcome = 'fp') AS mean_score_fp, avg(y_prob) FILTER (outcome = 'fn') AS mean_score_fn
FROM judged_predictions
GROUP BY ALL
