-- uses: judged_reports
SELECT feed, report_id, reported_at, batch_size, coalesce(status, 'insufficient_data') AS status,
       CASE status WHEN 'no_material_drift' THEN 'none' WHEN 'warning' THEN 'warning' WHEN 'critical' THEN 'critical'
       END AS overall_severity,
       overall_severity IS NOT NULL AS available, coalesce(warning_feature_names, []) AS warning_feature_names
FROM (SELECT * FROM judged_reports
      QUALIFY row_number() OVER (PARTITION BY feed ORDER BY reported_at DESC, report_id DESC) = 1)
FULL JOIN (SELECT DISTINCT feed FROM monitored_shipments) USING (feed)
