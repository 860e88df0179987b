-- uses: usable_predictions
-- Calibration curves over 8 and 10 bins.
WITH sorted AS (
    SELECT *, unnest([8, 10]) AS bins
    FROM (SELECT model_name, fold, list(y_prob ORDER BY y_prob) AS s, count(*) - 1 AS top
          FROM usable_predictions GROUP BY ALL)
),
cuts AS (
    SELECT model_name, fold, bins, unnest(['uniform', 'quantile']) AS strategy,
           [s[top * k // bins + 1] + coalesce(s[top * k // bins + 2] - s[top * k // bins + 1], 0)
                * (top * k % bins / bins) FOR k IN range(1, bins)] AS quantiles
    FROM sorted
)
SELECT model_name, fold, bins, strategy,
       if(strategy = 'uniform', len([k FOR k IN range(1, bins) IF k / bins <= y_prob]),
          len([q FOR q IN quantiles IF q < y_prob]))::INT AS bin_no,
       count(*) AS n_rows, avg(y_prob) AS mean_score, avg(y_true) AS positive_rate
FROM usable_predictions JOIN cuts USING (model_name, fold)
GROUP BY ALL
