-- uses: preprocessing_fit, champion_contributions
WITH terms AS (
    SELECT row_no, term, (if(isfinite(x), x, fill_value) - center) / spread AS value, kind
    FROM champion_contributions JOIN preprocessing_fit USING (feature)
    WHERE kind = 'numeric' OR text = category OR text IS NULL AND is_fill
),
wide AS (
    SELECT * FROM terms PIVOT (max(value) FOR term IN (
        'declared_value_eur', 'shipment_weight_kg', 'value_to_weight_ratio', 'declaration_completeness_score',
        'documentation_count', 'previous_discrepancies', 'sender_history_length', 'route_rarity',
        'declared_vs_estimated_value_deviation', 'submission_hour', 'expedited_shipment', 'log_declared_value',
        'is_off_hours') GROUP BY row_no)
),
active AS (SELECT row_no, list(term ORDER BY term) AS names FROM terms WHERE kind = 'categorical' GROUP BY row_no)
SELECT shipment_id, feed, batch_no, wide.* EXCLUDE row_no, coalesce(names, []) AS active_terms
FROM compared_rows JOIN wide USING (row_no) LEFT JOIN active USING (row_no)
WHERE feed IS NOT NULL
