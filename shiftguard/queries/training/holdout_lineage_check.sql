-- uses: valid_shipments, usable_predictions, review_outcome_upsert
WITH evaluated(evaluation_set, shipment_id) AS (
    SELECT 'time_test', shipment_id FROM valid_shipments WHERE generation_period = 3
    UNION SELECT 'saved_test', shipment_id FROM usable_predictions WHERE fold = 'test'
    UNION SELECT 'live_labelled', shipment_id FROM monitored_shipments JOIN review_outcome_upsert USING (shipment_id)
),
listed AS (
    SELECT shipment_id, bool_or(fold = 'train') AS in_train, bool_or(fold = 'val') AS in_val
    FROM split_manifest GROUP BY shipment_id
)
SELECT evaluation_set, count(shipment_id) AS n_ids, count(*) FILTER (in_train) AS n_in_train,
       count(*) FILTER (in_val) AS n_in_val, count(*) FILTER (in_train OR in_val) AS n_seen,
       count(shipment_id) - count(in_train) AS n_unlisted,
       coalesce(list(shipment_id ORDER BY shipment_id) FILTER (in_train OR in_val), [])[:5] AS examples,
       n_seen = 0 AS held_out
FROM (VALUES ('time_test'), ('saved_test'), ('live_labelled')) AS names(evaluation_set)
LEFT JOIN evaluated USING (evaluation_set) LEFT JOIN listed USING (shipment_id)
GROUP BY evaluation_set
