SELECT fold_a, fold_b, count(shipment_id) AS n_shared,
       coalesce(list(shipment_id ORDER BY shipment_id) FILTER (shipment_id IS NOT NULL), [])[:5] AS examples
FROM (VALUES ('train', 'val'), ('train', 'test'), ('val', 'test')) AS pairs(fold_a, fold_b)
LEFT JOIN (SELECT DISTINCT a.fold AS fold_a, b.fold AS fold_b, shipment_id
           FROM split_manifest a JOIN split_manifest b USING (shipment_id)) USING (fold_a, fold_b)
GROUP BY ALL
