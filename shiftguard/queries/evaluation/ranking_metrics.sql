-- uses: usable_predictions
SELECT model_name, fold, count(*) AS n, avg(precision_there) FILTER (y_true = 1) AS pr_auc,
       avg(beaten) FILTER (y_true = 1) / nullif(sum(1 - y_true), 0) AS roc_auc,
       avg((y_prob - y_true) ** 2) AS brier_score
FROM (SELECT *, avg(y_true) OVER (PARTITION BY model_name, fold ORDER BY y_prob DESC) AS precision_there,
             sum(1 - y_true) OVER (PARTITION BY model_name, fold ORDER BY y_prob)
                 - sum(1 - y_true) OVER (PARTITION BY model_name, fold, y_prob) / 2 AS beaten
      FROM usable_predictions)
GROUP BY ALL
