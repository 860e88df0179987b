-- uses: compared_rows
-- One row per compared row and model input, with its raw value and its part of the champion's logit.
WITH numeric_terms AS (SELECT unnest(numeric_terms, recursive := true) FROM linear_models WHERE is_champion),
category_terms AS (SELECT unnest(category_terms, recursive := true) FROM linear_models WHERE is_champion),
numbers AS (
    SELECT row_no, feature, x FROM compared_rows UNPIVOT INCLUDE NULLS (x FOR feature IN (
        declared_value_eur, shipment_weight_kg, value_to_weight_ratio, declaration_completeness_score,
        documentation_count, previous_discrepancies, sender_history_length, route_rarity,
        declared_vs_estimated_value_deviation, submission_hour, expedited_shipment, log_declared_value, is_off_hours))
),
texts AS (
    SELECT row_no, feature, text FROM compared_rows UNPIVOT INCLUDE NULLS (
        text FOR feature IN (transport_mode, origin_region, destination_region, commodity_category))
),
filled AS (
    SELECT row_no, feature, text, coalesce(text, category) AS category
    FROM texts JOIN category_terms USING (feature) WHERE is_fill
)
SELECT row_no, feature, 'numeric' AS kind, x, NULL AS text,
       (if(isfinite(x), x, fill_value) - center) / spread * coefficient AS contribution,
       isfinite(x) IS NOT TRUE AS was_filled, false AS unseen_category
FROM numbers JOIN numeric_terms USING (feature)
UNION ALL
SELECT row_no, feature, 'categorical', NULL, text, coalesce(coefficient, 0), text IS NULL, coefficient IS NULL
FROM filled LEFT JOIN category_terms USING (feature, category)
