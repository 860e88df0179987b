-- uses: batch_sizes, drift_feature_severity, drift_review_score
WITH found AS (
    SELECT feed, batch_no, batch_size, if(batch_size >= 50, s.severity, NULL) AS score_severity,
           (count(*) FILTER (f.severity = 'warning' AND batch_size >= 50))::INT AS n_warning_features,
           if(batch_size >= 50, count(*) FILTER (f.severity = 'critical') + (s.severity = 'critical')::INT, 0)::INT
               AS n_critical_features,
           coalesce(list(feature ORDER BY feature) FILTER (f.severity <> 'none' AND batch_size >= 50), [])
               AS warning_feature_names,
           max(unseen_category_rate) >= 0.01 AS unseen
    FROM batch_sizes LEFT JOIN drift_feature_severity f USING (feed, batch_no)
    LEFT JOIN drift_review_score s USING (feed, batch_no)
    GROUP BY feed, batch_no, batch_size, s.severity
)
SELECT feed, batch_no, batch_size,
       CASE WHEN batch_size < 50 THEN 'insufficient_data' WHEN n_critical_features > 0 THEN 'critical'
            WHEN score_severity = 'warning' OR n_warning_features >= 2 OR unseen OR list_has_any(
                warning_feature_names, lag(warning_feature_names) OVER (PARTITION BY feed ORDER BY batch_no))
            THEN 'warning' ELSE 'no_material_drift' END AS status,
       score_severity, n_warning_features, n_critical_features, warning_feature_names
FROM found
