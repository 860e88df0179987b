-- uses: held_out_batch as live_rows, drift_feature_severity
SELECT *, severity <> 'none' AS drift_detected
FROM (SELECT feature, kind, if(kind = 'numeric', psi, jensen_shannon_divergence) AS drift_score,
             CASE WHEN psi >= 0.15 OR severity = 'critical' THEN 'critical'
                  WHEN kind = 'categorical' THEN severity
                  WHEN ks_statistic >= 0.10 OR nullif(standardized_mean_difference, 'inf') >= 0.20
                       OR abs(missing_rate_change) >= 0.05 THEN 'warning'
                  ELSE 'none' END AS severity
      FROM drift_feature_severity)
