-- uses: weekly_rows as live_rows, window_sizes, drift_review_score
SELECT feed, batch_no AS week_start, n_rows, model_version, reference_rows,
       n_rows < 50 OR reference_rows = 0 AS insufficient_data,
       if(insufficient_data, NULL, psi) AS score_psi, if(insufficient_data, NULL, mean_shift) AS mean_shift,
       if(insufficient_data, NULL, current_review_rate) AS current_review_rate,
       if(insufficient_data, NULL, predicted_review_rate_change) AS predicted_review_rate_change
FROM window_sizes LEFT JOIN drift_review_score USING (feed, batch_no)
JOIN (SELECT *, (SELECT count(*) FROM train) AS reference_rows FROM linear_models) ON is_champion
