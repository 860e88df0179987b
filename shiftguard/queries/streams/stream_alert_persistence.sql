-- uses: judged_reports
SELECT report_id, feed, previous_report_id, status, persistent_features FROM judged_reports
