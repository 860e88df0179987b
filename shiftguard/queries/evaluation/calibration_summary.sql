-- uses: binned_predictions
SELECT model_name, fold, (sum(n_rows) FILTER (bins = 10 AND strategy = 'uniform'))::BIGINT AS n,
       sum(n_rows * abs(positive_rate - mean_score)) FILTER (bins = 10 AND strategy = 'uniform') / n AS ece_10,
       sum(n_rows * abs(positive_rate - mean_score)) FILTER (bins = 8 AND strategy = 'uniform') / n AS ece_8,
       nullif(corr(mean_score, positive_rate) FILTER (bins = 8 AND strategy = 'quantile'), 'nan') AS curve_correlation
FROM binned_predictions
GROUP BY model_name, fold
