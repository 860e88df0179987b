-- uses: judged_predictions
WITH counted AS (
    SELECT model_name, group_column, coalesce(text, 'missing') AS group_value, count(*) AS n,
           count(*) < 50 AS small_sample, avg(y_true) AS target_prevalence, avg(flagged::INT) AS predicted_review_rate,
           avg(y_prob) AS mean_review_score, if(min(y_true) < max(y_true), 1, NULL) AS defined,
           count(*) FILTER (outcome = 'tp') AS tp, count(*) FILTER (outcome = 'fp') AS fp,
           count(*) FILTER (outcome = 'fn') AS fn, count(*) FILTER (outcome = 'tn') AS tn
    FROM (SELECT * REPLACE (expedited_shipment::VARCHAR AS expedited_shipment,
                            generation_period::VARCHAR AS generation_period)
          FROM judged_predictions WHERE known AND fold = 'val')
    UNPIVOT INCLUDE NULLS (text FOR group_column IN (
        transport_mode, commodity_category, origin_region, destination_region, expedited_shipment, generation_period))
    GROUP BY ALL
),
bounded AS (
    SELECT *, [[(tp / t + 1.96 ** 2 / (2 * t) + side * 1.96 * sqrt(tp / t * (1 - tp / t) / t + (1.96 / (2 * t)) ** 2))
                / (1 + 1.96 ** 2 / t) FOR side IN [-1, 1]] FOR t IN [nullif(tp + fp, 0), nullif(tp + fn, 0)]] AS wilson
    FROM counted
)
SELECT * EXCLUDE (defined, tp, fp, fn, tn, wilson), defined * tp / greatest(tp + fp, 1) AS precision_positive,
       defined * tp / (tp + fn) AS recall_positive, defined * 2 * tp / (2 * tp + fp + fn) AS f1_positive,
       defined * fp / (fp + tn) AS false_positive_rate, defined * fn / (fn + tp) AS false_negative_rate,
       wilson[1][1] * sign(tp) AS precision_ci_low, wilson[1][2] AS precision_ci_high,
       wilson[2][1] * sign(tp) AS recall_ci_low, wilson[2][2] AS recall_ci_high
FROM bounded
