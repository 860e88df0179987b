-- uses: population_stability, largest_gaps
WITH rates AS (
    SELECT feed, batch_no, (SELECT avg(flagged::INT) FROM champion_scores WHERE feed IS NULL) AS reference_review_rate,
           avg(flagged::INT) AS current_review_rate
    FROM champion_scores GROUP BY feed, batch_no
)
SELECT feed, batch_no, psi, ks_statistic, reference_review_rate, current_review_rate,
       current_review_rate - reference_review_rate AS predicted_review_rate_change, c.mean - r.mean AS mean_shift,
       c.quantiles[1] - r.quantiles[1] AS q10_shift, c.quantiles[2] - r.quantiles[2] AS q25_shift,
       c.quantiles[3] - r.quantiles[3] AS q50_shift, c.quantiles[4] - r.quantiles[4] AS q75_shift,
       c.quantiles[5] - r.quantiles[5] AS q90_shift,
       CASE WHEN psi >= 0.25 OR ks_statistic >= 0.20 OR abs(predicted_review_rate_change) >= 0.08 THEN 'critical'
            WHEN psi >= 0.10 OR ks_statistic >= 0.10 OR abs(predicted_review_rate_change) >= 0.05 THEN 'warning'
            ELSE 'none' END AS severity
FROM numeric_sides JOIN population_stability USING (feed, batch_no, feature)
JOIN largest_gaps USING (feed, batch_no, feature) JOIN rates USING (feed, batch_no)
WHERE feature = 'review_score'
