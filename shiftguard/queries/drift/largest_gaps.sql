-- uses: numeric_sides
-- Walks over all values of both sides for every batch.
WITH counts AS (
    SELECT feed, batch_no, feature, value, count(*) AS n FROM numeric_values WHERE value IS NOT NULL GROUP BY ALL
),
merged AS (
    SELECT feed, batch_no, feature, value, n AS live, 0 AS usual FROM counts WHERE feed IS NOT NULL
    UNION ALL
    SELECT b.feed, b.batch_no, feature, value, 0, n
    FROM counts JOIN numeric_sides b USING (feature) WHERE counts.feed IS NULL
),
walked AS (
    SELECT feed, batch_no, feature, sum(live) OVER upto AS live, sum(usual) OVER upto AS usual
    FROM merged WINDOW upto AS (PARTITION BY feed, batch_no, feature ORDER BY value)
)
SELECT feed, batch_no, feature, r.n AS n_reference, c.n AS n_current,
       max(CASE WHEN c.n = 0 OR r.n = 0 THEN NULL WHEN c.low = c.high AND r.low = r.high THEN 0
                ELSE abs(live / c.n - usual / r.n) END) AS ks_statistic
FROM numeric_sides LEFT JOIN walked USING (feed, batch_no, feature)
GROUP BY ALL
