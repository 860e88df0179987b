-- uses: largest_gaps
SELECT * EXCLUDE x,
       if(x < 0.1, 1, list_sum([2 * (-1) ** (k - 1) * exp(-2 * (k * x) ** 2) FOR k IN range(1, 100)])) AS ks_pvalue
FROM (SELECT *, ks_statistic * sqrt(n_reference * n_current / (n_reference + n_current)) AS x FROM largest_gaps)
WHERE feature <> 'review_score'
