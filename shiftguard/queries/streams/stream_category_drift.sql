-- uses: weekly_rows as live_rows, window_sizes, drift_categories
SELECT feed, batch_no AS week_start, feature, n_rows, jensen_shannon_divergence, total_variation_distance,
       unseen_category_rate
FROM drift_categories JOIN window_sizes USING (feed, batch_no)
