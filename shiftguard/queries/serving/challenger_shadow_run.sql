-- uses: compared_rows, review_outcome_upsert
WITH live AS MATERIALIZED (SELECT * FROM compared_rows WHERE feed IS NOT NULL),
numeric_terms AS (SELECT model_version, unnest(numeric_terms, recursive := true) FROM linear_models),
category_terms AS (SELECT model_version, unnest(category_terms, recursive := true) FROM linear_models),
parts AS (
    SELECT row_no, model_version, (if(isfinite(x), x, fill_value) - center) / spread * coefficient AS part
    FROM live UNPIVOT INCLUDE NULLS (x FOR feature IN (
        declared_value_eur, shipment_weight_kg, value_to_weight_ratio, declaration_completeness_score,
        documentation_count, previous_discrepancies, sender_history_length, route_rarity,
        declared_vs_estimated_value_deviation, submission_hour, expedited_shipment, log_declared_value, is_off_hours))
    JOIN numeric_terms USING (feature)
    UNION ALL
    SELECT row_no, model_version, if(coalesce(text = category, is_fill), coefficient, 0)
    FROM live UNPIVOT INCLUDE NULLS (
        text FOR feature IN (transport_mode, origin_region, destination_region, commodity_category))
    JOIN category_terms USING (feature)
),
flags AS (
    SELECT row_no, model_version, is_champion, 1 / (1 + exp(-(intercept + total))) >= threshold AS own,
           bool_or(own AND is_champion) OVER (PARTITION BY row_no) AS champion
    FROM (SELECT row_no, model_version, sum(part) AS total FROM parts GROUP BY ALL)
    JOIN linear_models USING (model_version)
)
SELECT feed, model_version, count(*) AS n_rows, count(*) FILTER (champion AND own) AS n_both,
       count(*) FILTER (champion AND NOT own) AS n_champion_only,
       count(*) FILTER (own AND NOT champion) AS n_challenger_only,
       count(*) FILTER (NOT own AND NOT champion) AS n_neither,
       1000 * (n_challenger_only - n_champion_only) / n_rows AS workload_change_per_1000,
       count(requires_review) AS n_labelled,
       count(*) FILTER (requires_review = 1 AND own AND NOT champion) AS positives_gained,
       count(*) FILTER (requires_review = 1 AND champion AND NOT own) AS positives_lost
FROM flags JOIN live USING (row_no) LEFT JOIN review_outcome_upsert USING (shipment_id)
WHERE NOT is_champion
GROUP BY feed, model_version
