-- uses: numeric_values
-- Summaries of each batch (c) beside those of the reference (r).
WITH summaries AS (
    SELECT feed, batch_no, feature,
           {n: count(value), low: min(value), high: max(value), mean: favg(value), variance: var_samp(value),
            missing_rate: count(*) FILTER (missing) / count(*),
            quantiles: quantile_cont(value, [0.1, 0.25, 0.5, 0.75, 0.9])} AS s
    FROM numeric_values GROUP BY ALL
)
SELECT live.feed, live.batch_no, feature, live.s AS c, usual.s AS r
FROM summaries live JOIN summaries usual USING (feature)
WHERE live.feed IS NOT NULL AND usual.feed IS NULL
