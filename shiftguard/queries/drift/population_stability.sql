-- uses: numeric_sides
WITH edges AS (
    SELECT feature, list_sort(list_distinct(
               [s[top * k // 10 + 1] + coalesce(s[top * k // 10 + 2] - s[top * k // 10 + 1], 0) * (top * k % 10 / 10)
                FOR k IN range(11)])) AS e
    FROM (SELECT feature, list(value ORDER BY value) AS s, count(*) - 1 AS top
          FROM numeric_values WHERE feed IS NULL AND value IS NOT NULL GROUP BY feature)
),
bins AS (SELECT feature, unnest(e[:-2]) AS low, unnest(e[2:]) AS high, e[-1] AS last FROM edges),
counts AS (
    SELECT feed, batch_no, feature, low,
           count(*) FILTER (value >= low AND (value < high OR value = high AND high = last)) AS n
    FROM numeric_values JOIN bins USING (feature) GROUP BY ALL
),
shares AS (
    SELECT *, greatest(n / nullif(sum(n) OVER (PARTITION BY feed, batch_no, feature), 0), 1e-12) AS share FROM counts
),
indexes AS (
    SELECT a.feed, a.batch_no, feature, if(sum(a.n) > 0, sum((a.share - b.share) * ln(a.share / b.share)), NULL) AS raw
    FROM shares a JOIN shares b USING (feature, low) WHERE b.feed IS NULL GROUP BY ALL
),
outside AS (
    SELECT feed, batch_no, feature, count(*) FILTER (value NOT BETWEEN r.low AND r.high) AS n_out_of_range
    FROM numeric_values JOIN numeric_sides USING (feed, batch_no, feature) GROUP BY ALL
)
SELECT feed, batch_no, feature, c.n AS n_current, n_out_of_range,
       CASE WHEN c.n = 0 OR r.n = 0 THEN NULL WHEN r.low = r.high THEN 0 ELSE raw END AS psi
FROM numeric_sides JOIN outside USING (feed, batch_no, feature) LEFT JOIN indexes USING (feed, batch_no, feature)
