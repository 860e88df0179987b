-- uses: valid_shipments
SELECT shipment_id, log_declared_value, is_off_hours,
       (1 - declaration_completeness_score) * abs(declared_vs_estimated_value_deviation) AS ix_incomplete_absdev,
       route_rarity * expedited_shipment AS ix_rarity_expedited,
       if(transport_mode = 'air', log_declared_value, 0) AS ix_high_value_air,
       if(previous_discrepancies >= 2 AND sender_history_length < 8, 1, 0) AS ix_discrep_new_sender,
       if(declared_vs_estimated_value_deviation < -0.35 AND declaration_completeness_score < 0.7, 1, 0)
           AS ix_underdeclare_incomplete,
       if(transport_mode = 'air' AND commodity_category IN ('electronics', 'pharmaceuticals', 'chemicals'), 1, 0)
           AS ix_air_sensitive,
       if(expedited_shipment = 1 AND shipment_weight_kg > 600, 1, 0) AS ix_heavy_fast
FROM valid_shipments
