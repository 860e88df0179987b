-- uses: champion_contributions
WITH counts AS (
    SELECT feed, batch_no, feature, text, count(*) AS n
    FROM champion_contributions JOIN compared_rows USING (row_no) WHERE kind = 'categorical' GROUP BY ALL
),
merged AS (
    SELECT feed, batch_no, feature, text, sum(live) AS live, sum(usual) AS usual
    FROM (SELECT feed, batch_no, feature, text, n AS live, 0 AS usual FROM counts
          UNION ALL
          SELECT DISTINCT b.feed, b.batch_no, feature, r.text, 0, r.n
          FROM counts b JOIN counts r USING (feature) WHERE r.feed IS NULL)
    WHERE feed IS NOT NULL GROUP BY ALL
),
shares AS (
    SELECT *, live / sum(live) OVER batch AS c, usual / sum(usual) OVER batch AS r
    FROM merged WINDOW batch AS (PARTITION BY feed, batch_no, feature)
),
floored AS (
    SELECT *, greatest(c, 1e-12) / sum(greatest(c, 1e-12)) OVER side AS p,
           greatest(r, 1e-12) / sum(greatest(r, 1e-12)) OVER side AS q, usual = 0 AND text IS NOT NULL AS unseen
    FROM shares WINDOW side AS (PARTITION BY feed, batch_no, feature)
)
SELECT feed, batch_no, feature,
       sum(p * ln(2 * p / (p + q)) + q * ln(2 * q / (p + q))) / 2 AS jensen_shannon_divergence,
       sum(abs(c - r)) / 2 AS total_variation_distance,
       coalesce(sum(live) FILTER (unseen) / sum(live) FILTER (text IS NOT NULL), 0) AS unseen_category_rate,
       coalesce(list(text ORDER BY text) FILTER (unseen), [])[:20] AS unseen_categories,
       coalesce(sum(c - r) FILTER (text IS NULL), 0) AS missing_rate_change
FROM floored
GROUP BY ALL
