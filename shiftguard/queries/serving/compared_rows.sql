-- uses: train, live_rows
-- The training rows, which have no feed, and the live rows, with all model inputs.
SELECT row_number() OVER () AS row_no, *
FROM (SELECT * EXCLUDE requires_review FROM train
      UNION ALL BY NAME
      SELECT *, ln(1 + if(declared_value_eur > -1, declared_value_eur, NULL)) AS log_declared_value,
             if(submission_hour < 6 OR submission_hour >= 22, 1, 0) AS is_off_hours
      FROM live_rows)
