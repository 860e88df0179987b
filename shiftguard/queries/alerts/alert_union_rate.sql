-- uses: judged_reports
WITH complete AS (SELECT * FROM judged_reports WHERE batch_size >= 50 AND NOT failed),
feeds AS (
    SELECT feed, count(*) AS n_reports,
           avg((report_id IN (SELECT report_id FROM alert_reasons))::INT) AS any_reason_rate,
           avg((status <> 'no_material_drift')::INT) AS alert_rate,
           avg((legacy_status <> 'no_material_drift')::INT) AS legacy_alert_rate
    FROM complete GROUP BY feed
),
names AS (
    SELECT feed, count(DISTINCT report_id) AS n FROM complete JOIN alert_reasons USING (report_id) GROUP BY feed, name
)
SELECT feed, n_reports, any_reason_rate, 1 - product(1 - coalesce(n, 0) / n_reports) AS expected_union_rate,
       alert_rate, legacy_alert_rate
FROM feeds LEFT JOIN names USING (feed)
GROUP BY ALL
