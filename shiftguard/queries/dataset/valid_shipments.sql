-- uses: shipment_quarantine
SELECT DISTINCT * REPLACE (
           if(isnan(declaration_completeness_score), NULL, declaration_completeness_score)
               AS declaration_completeness_score,
           if(isnan(documentation_count), NULL, documentation_count) AS documentation_count,
           if(isnan(sender_history_length), NULL, sender_history_length) AS sender_history_length,
           if(isnan(route_rarity), NULL, route_rarity) AS route_rarity,
           if(isnan(declared_vs_estimated_value_deviation), NULL, declared_vs_estimated_value_deviation)
               AS declared_vs_estimated_value_deviation),
       ln(1 + greatest(declared_value_eur, 0)) AS log_declared_value,
       (submission_hour < 6 OR submission_hour >= 22)::INT AS is_off_hours
FROM shipments ANTI JOIN shipment_quarantine USING (shipment_id)
