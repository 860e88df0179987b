-- uses: train
-- One row per training shipment and numeric model input.
SELECT shipment_id, requires_review, feature, x
FROM train UNPIVOT INCLUDE NULLS (x FOR feature IN (
    declared_value_eur, shipment_weight_kg, value_to_weight_ratio, declaration_completeness_score,
    documentation_count, previous_discrepancies, sender_history_length, route_rarity,
    declared_vs_estimated_value_deviation, submission_hour, expedited_shipment, log_declared_value, is_off_hours))
