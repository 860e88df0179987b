-- uses: drift_psi, largest_gaps, drift_mean_missing, drift_categories
WITH measures AS (
    SELECT *, 'numeric' AS kind
    FROM drift_psi JOIN (SELECT * EXCLUDE n_current FROM largest_gaps) USING (feed, batch_no, feature)
    JOIN drift_mean_missing USING (feed, batch_no, feature)
    UNION ALL BY NAME
    SELECT *, 'categorical' AS kind FROM drift_categories
)
SELECT feed, batch_no, feature, kind, psi, ks_statistic, standardized_mean_difference, jensen_shannon_divergence,
       total_variation_distance, unseen_category_rate, missing_rate_change,
       CASE WHEN psi >= 0.25 OR ks_statistic >= 0.20 OR nullif(standardized_mean_difference, 'inf') >= 0.50
                 OR jensen_shannon_divergence >= 0.15 OR total_variation_distance >= 0.25
                 OR unseen_category_rate >= 0.05 OR abs(missing_rate_change) >= 0.15 THEN 'critical'
            WHEN psi >= 0.10 OR ks_statistic >= 0.10 OR nullif(standardized_mean_difference, 'inf') >= 0.20
                 OR jensen_shannon_divergence >= 0.05 OR total_variation_distance >= 0.10
                 OR unseen_category_rate >= 0.01 OR abs(missing_rate_change) >= 0.05 THEN 'warning'
            ELSE 'none' END AS severity
FROM measures
