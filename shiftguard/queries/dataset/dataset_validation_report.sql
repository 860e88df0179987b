-- uses: checked_cells, column_quality_profile
WITH profile AS (
    SELECT * FROM column_quality_profile
    JOIN (SELECT DISTINCT column_name, optional FROM checked_cells) USING (column_name)
)
SELECT 'missing_value' AS check_name, column_name, n_missing::DOUBLE AS observed
FROM profile WHERE n_missing > 0 AND NOT optional
UNION ALL
SELECT CASE WHEN column_name = 'event_date' THEN 'bad_date' WHEN column_name = 'requires_review' THEN 'bad_label'
            WHEN column_name IN (SELECT feature FROM vocabulary) THEN 'bad_category' ELSE 'out_of_range' END,
       column_name, n_violations
FROM profile WHERE n_violations > 0
UNION ALL
SELECT 'duplicate_id', column_name, n_rows - n_distinct
FROM profile WHERE column_name = 'shipment_id' AND n_rows > n_distinct
UNION ALL
SELECT 'positive_rate', 'requires_review', avg(requires_review)
FROM shipments HAVING count(*) >= 2000 AND avg(requires_review) NOT BETWEEN 0.08 AND 0.15
UNION ALL
SELECT 'missing_rate', column_name, missing_rate
FROM profile WHERE optional AND n_rows >= 500 AND n_missing > 0 AND missing_rate NOT BETWEEN 0.005 AND 0.08
UNION ALL
SELECT 'no_missing_data', '*', 0 FROM profile WHERE optional HAVING max(n_rows) >= 500 AND sum(n_missing) = 0
UNION ALL
SELECT 'empty', '*', 0 FROM shipments HAVING count(*) = 0
UNION ALL
SELECT 'label_leakage', x.column_name, abs(corr(x.number, y.number)) AS strength
FROM checked_cells x JOIN checked_cells y ON x.row_no = y.row_no AND y.column_name = 'requires_review'
WHERE isfinite(x.number) AND isfinite(y.number) AND x.column_name NOT IN ('requires_review', 'generation_period')
GROUP BY x.column_name HAVING count(*) >= 20 AND isfinite(strength) AND strength >= 0.98
