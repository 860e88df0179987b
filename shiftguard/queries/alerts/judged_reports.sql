-- uses: alert_reasons
WITH worst AS (
    SELECT report_id, name, bool_or(severity = 'critical') AS critical, name <> 'review_score' AS is_feature
    FROM alert_reasons WHERE isfinite(observed_value) GROUP BY report_id, name
),
found AS (
    SELECT report_id, feed, reported_at, batch_size, feature_metrics IS NULL AS failed,
           (count(*) FILTER (is_feature AND NOT critical))::INT AS n_warning_features,
           (count(*) FILTER (critical))::INT AS n_critical_features, bool_or(NOT is_feature) AS score_alerts,
           coalesce(list(name ORDER BY name) FILTER (is_feature), []) AS warning_feature_names
    FROM (SELECT DISTINCT * FROM drift_reports) LEFT JOIN worst USING (report_id)
    GROUP BY ALL
),
linked AS (
    SELECT *, lag(report_id) OVER by_time AS previous_report_id,
           lag(warning_feature_names, 1, []) OVER by_time AS earlier,
           CASE WHEN coalesce(batch_size, 0) < 50 THEN 'insufficient_data' WHEN failed THEN 'monitoring_error'
                WHEN n_critical_features > 0 THEN 'critical'
                WHEN score_alerts OR n_warning_features >= 2
                     OR report_id IN (SELECT report_id FROM alert_reasons WHERE metric = 'unseen_category_rate')
                THEN 'warning' END AS settled
    FROM found WINDOW by_time AS (PARTITION BY feed ORDER BY reported_at, report_id)
)
SELECT *, [name FOR name IN warning_feature_names IF list_contains(earlier, name)] AS persistent_features,
       coalesce(settled, if(len(persistent_features) > 0, 'warning', 'no_material_drift')) AS status,
       coalesce(settled, if(n_warning_features > 0, 'warning', 'no_material_drift')) AS legacy_status,
       status = 'no_material_drift' AND n_warning_features = 1
           AND report_id NOT IN (SELECT report_id FROM alert_reasons WHERE name = 'review_score')
           AS isolated_weak_warning
FROM linked
