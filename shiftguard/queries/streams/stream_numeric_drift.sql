-- uses: weekly_rows as live_rows, window_sizes, drift_psi, drift_mean_missing
SELECT feed, batch_no AS week_start, feature, n_rows, psi, standardized_mean_difference, missing_rate_change
FROM drift_psi JOIN drift_mean_missing USING (feed, batch_no, feature) JOIN window_sizes USING (feed, batch_no)
