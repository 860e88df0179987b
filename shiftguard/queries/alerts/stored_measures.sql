-- One row per complete report, name and measure that isn't missing.
WITH complete AS (SELECT DISTINCT * FROM drift_reports WHERE batch_size >= 50 AND feature_metrics IS NOT NULL),
entries AS (
    SELECT report_id, unnest(feature_metrics, recursive := true) FROM complete
    UNION ALL BY NAME
    SELECT report_id, 'review_score' AS feature, unnest(score_drift) FROM complete
)
SELECT report_id, feature AS name, metric, observed_value,
       if(metric LIKE '%change', abs(observed_value), observed_value) AS size,
       (SELECT count(*) FROM complete) AS n_complete
FROM entries UNPIVOT (observed_value FOR metric IN (COLUMNS(* EXCLUDE (report_id, feature))))
WHERE NOT isnan(observed_value)
