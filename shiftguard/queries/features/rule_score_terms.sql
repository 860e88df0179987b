-- uses: train
WITH filled AS (
    SELECT *, coalesce(declaration_completeness_score, median(declaration_completeness_score) OVER ()) AS completeness,
           coalesce(documentation_count, median(documentation_count) OVER ()) AS documents,
           coalesce(sender_history_length, median(sender_history_length) OVER ()) AS history,
           coalesce(route_rarity, median(route_rarity) OVER ()) AS rarity,
           coalesce(declared_vs_estimated_value_deviation, median(declared_vs_estimated_value_deviation) OVER ())
               AS deviation
    FROM train
),
squashed AS (
    SELECT *, list_transform(
               [(value_to_weight_ratio - 180) / 70, (3 - documents) / 1.2, (history - 30) / 10,
                (0.58 - completeness) / 0.12, (8 - history) / 3.5, (log_declared_value - 10.2) / 0.8],
               lambda x: 1 / (1 + exp(-greatest(-20, least(20, x))))) AS s
    FROM filled
)
SELECT shipment_id, 1.25 * s[1] AS high_ratio, 0.55 * s[2] AS sparse_docs, 0.45 * is_off_hours::DOUBLE AS off_hours,
       0.25 * tanh(previous_discrepancies / 2) AS discrep_tanh, -0.35 * s[3] AS long_history,
       1.05 * s[4] * least(abs(deviation), 2.5) AS incomplete_absdev,
       0.85 * (previous_discrepancies >= 2)::DOUBLE * s[5] AS discrep_new_sender,
       0.70 * rarity * expedited_shipment AS rarity_expedited,
       0.60 * (transport_mode = 'air'
               AND commodity_category IN ('electronics', 'pharmaceuticals', 'chemicals'))::DOUBLE AS air_sensitive,
       0.50 * expedited_shipment * (shipment_weight_kg > 600)::DOUBLE AS heavy_fast,
       0.35 * (transport_mode = 'air')::DOUBLE * s[6] AS high_value_air,
       0.40 * (deviation < -0.35 AND completeness < 0.7)::DOUBLE AS underdeclare_incomplete,
       high_ratio + sparse_docs + off_hours + discrep_tanh + long_history + incomplete_absdev + discrep_new_sender
           + rarity_expedited + air_sensitive + heavy_fast + high_value_air + underdeclare_incomplete AS rule_score
FROM squashed
