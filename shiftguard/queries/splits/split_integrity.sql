SELECT fold, count(*) AS n_rows, count(*) - count(shipment_id) AS n_null_ids, count(DISTINCT shipment_id) AS n_ids,
       n_rows - n_null_ids - n_ids AS n_duplicates,
       count(DISTINCT shipment_id) FILTER (folds > 1) AS n_shared_ids,
       count(DISTINCT shipment_id) FILTER (NOT known) AS n_unknown_ids,
       n_null_ids + n_duplicates + n_shared_ids = 0 AS ok
FROM (SELECT *, count(DISTINCT fold) OVER (PARTITION BY shipment_id) AS folds,
             shipment_id IN (SELECT shipment_id FROM shipments) AS known
      FROM split_manifest)
GROUP BY fold
