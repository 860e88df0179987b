-- uses: judged_reports
SELECT report_id, feed, status, legacy_status, n_warning_features, n_critical_features, warning_feature_names,
       isolated_weak_warning
FROM judged_reports
