-- uses: punctual_rows as live_rows, window_sizes as batch_sizes, monitoring_run
SELECT feed, batch_no AS week_start, batch_size AS n_rows, batch_sizes.n_rows - batch_size AS n_late, status,
       warning_feature_names
FROM monitoring_run JOIN batch_sizes USING (feed, batch_no, batch_size)
