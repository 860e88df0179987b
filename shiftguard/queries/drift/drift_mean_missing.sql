-- uses: numeric_sides
SELECT feed, batch_no, feature,
       CASE WHEN c.n < 2 OR r.n < 2 THEN NULL
            WHEN sqrt((c.variance + r.variance) / 2) > 1e-12
                THEN abs(c.mean - r.mean) / sqrt((c.variance + r.variance) / 2)
            WHEN c.mean = r.mean THEN 0 ELSE 'inf'::DOUBLE END AS standardized_mean_difference,
       r.missing_rate AS reference_missing_rate, c.missing_rate AS current_missing_rate,
       c.missing_rate - r.missing_rate AS missing_rate_change
FROM numeric_sides WHERE feature <> 'review_score'
