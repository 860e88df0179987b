-- uses: vocabulary
-- One row per shipments row and column, with whether the value is missing and whether it keeps its rule.
WITH numbered AS (SELECT row_number() OVER () AS row_no, * FROM shipments),
bounds(column_name, low, high) AS (
    VALUES ('generation_period', 0, 20), ('declared_value_eur', 1, 5000000), ('shipment_weight_kg', 0.05, 80000),
           ('value_to_weight_ratio', 0, 1000000), ('declaration_completeness_score', 0, 1),
           ('documentation_count', 0, 40), ('previous_discrepancies', 0, 50), ('sender_history_length', 0, 240),
           ('route_rarity', 0, 1), ('declared_vs_estimated_value_deviation', -2, 8), ('submission_hour', 0, 23),
           ('expedited_shipment', 0, 1), ('requires_review', 0, 1)
),
cells AS (
    SELECT * FROM (SELECT row_no, shipment_id AS id, COLUMNS(* EXCLUDE row_no)::VARCHAR FROM numbered)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no, id))))
)
SELECT row_no, id AS shipment_id, column_name, text,
       CASE WHEN low IS NOT NULL THEN TRY_CAST(text AS DOUBLE) END AS number,
       text IS NULL OR coalesce(isnan(number), false) AS missing,
       column_name IN ('declaration_completeness_score', 'documentation_count', 'sender_history_length',
                       'route_rarity', 'declared_vs_estimated_value_deviation') AS optional,
       NOT missing AND NOT CASE
           WHEN column_name = 'shipment_id' THEN true
           WHEN column_name = 'event_date'
               THEN coalesce(strftime(try_strptime(text, '%Y-%m-%d'), '%Y-%m-%d') = text, false)
           WHEN low IS NOT NULL THEN number BETWEEN low AND high
           ELSE list_contains(categories, text)
       END AS broken
FROM cells LEFT JOIN bounds USING (column_name) LEFT JOIN vocabulary ON feature = column_name
