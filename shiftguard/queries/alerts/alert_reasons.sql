-- uses: stored_measures
SELECT report_id, name, metric, observed_value, warning::DOUBLE AS warning_threshold,
       critical::DOUBLE AS critical_threshold, if(size >= critical, 'critical', 'warning') AS severity,
       size >= critical AND (metric LIKE '%change' OR metric = 'unseen_category_rate') AS immediate_critical
FROM stored_measures JOIN (VALUES
    ('psi', 0.10, 0.25), ('ks_statistic', 0.10, 0.20), ('standardized_mean_difference', 0.20, 0.50),
    ('jensen_shannon_divergence', 0.05, 0.15), ('total_variation_distance', 0.10, 0.25),
    ('unseen_category_rate', 0.01, 0.05), ('missing_rate_change', 0.05, 0.15),
    ('predicted_review_rate_change', 0.05, 0.08)
) AS limits(metric, warning, critical) USING (metric)
WHERE size >= warning
