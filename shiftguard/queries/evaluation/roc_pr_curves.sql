-- uses: usable_predictions
SELECT DISTINCT model_name, fold, y_prob AS threshold,
       count(*) FILTER (y_true = 1) OVER at_least AS true_positives,
       count(*) FILTER (y_true = 0) OVER at_least AS false_positives, avg(y_true) OVER at_least AS precision_positive,
       true_positives / nullif(sum(y_true) OVER whole, 0) AS recall_positive,
       false_positives / nullif(sum(1 - y_true) OVER whole, 0) AS false_positive_rate
FROM usable_predictions
WINDOW whole AS (PARTITION BY model_name, fold), at_least AS (PARTITION BY model_name, fold ORDER BY y_prob DESC)
