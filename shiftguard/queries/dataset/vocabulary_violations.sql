-- uses: vocabulary
SELECT table_name, feature, category, count(*) AS n_rows, count(DISTINCT shipment_id) AS n_shipments
FROM (SELECT 'shipments' AS table_name, * FROM shipments
      UNION ALL BY NAME SELECT 'monitored_shipments' AS table_name, * FROM monitored_shipments)
UNPIVOT (category FOR feature IN (transport_mode, origin_region, destination_region, commodity_category))
JOIN vocabulary USING (feature)
WHERE NOT list_contains(categories, category)
GROUP BY ALL
