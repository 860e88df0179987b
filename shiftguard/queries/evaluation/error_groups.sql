-- uses: judged_predictions
WITH banded AS (
    SELECT model_name, fold, outcome, transport_mode, commodity_category, origin_region,
           expedited_shipment::VARCHAR AS expedited_shipment,
           CASE WHEN declaration_completeness_score < 0 THEN NULL
                WHEN declaration_completeness_score <= 0.6 THEN 'low'
                WHEN declaration_completeness_score <= 0.8 THEN 'medium'
                WHEN declaration_completeness_score <= 1.01 THEN 'high' END AS completeness_band,
           CASE WHEN previous_discrepancies = 0 THEN 'none' WHEN previous_discrepancies = 1 THEN 'one'
                WHEN previous_discrepancies BETWEEN 2 AND 100 THEN 'two_or_more' END AS discrepancy_band
    FROM judged_predictions WHERE known
),
counted AS (
    SELECT model_name, fold, group_column, coalesce(text, 'missing') AS group_value, count(*) AS n,
           count(*) FILTER (outcome = 'tp') AS true_positives, count(*) FILTER (outcome = 'fp') AS false_positives,
           count(*) FILTER (outcome = 'fn') AS false_negatives, count(*) FILTER (outcome = 'tn') AS true_negatives
    FROM banded UNPIVOT INCLUDE NULLS (text FOR group_column IN (COLUMNS(* EXCLUDE (model_name, fold, outcome))))
    GROUP BY ALL
)
SELECT *, false_positives / n AS fp_rate, false_negatives / n AS fn_rate,
       false_positives / greatest(sum(false_positives) OVER whole, 1) AS share_of_all_fp,
       false_negatives / greatest(sum(false_negatives) OVER whole, 1) AS share_of_all_fn
FROM counted
WINDOW whole AS (PARTITION BY model_name, fold, group_column)
