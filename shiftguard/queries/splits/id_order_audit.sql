WITH ids AS (
    SELECT DISTINCT shipment_id, event_date, generation_period, string_split(shipment_id, '-') AS pieces,
           CASE WHEN len(pieces) = 3 AND regexp_full_match(pieces[3], '[0-9]{1,18}')
                THEN TRY_CAST(pieces[3] AS BIGINT) END AS number
    FROM shipments
),
steps AS (
    SELECT event_date < lag(event_date) OVER (ORDER BY number, shipment_id) AS backwards
    FROM ids
    WHERE number IS NOT NULL AND strftime(try_strptime(event_date, '%Y-%m-%d'), '%Y-%m-%d') = event_date
)
SELECT count(*) AS n_ids, count(*) - count(number) AS n_malformed_ids,
       CASE WHEN regr_count(number, generation_period) > 20
            THEN nullif(corr(number, generation_period), 'nan') END AS number_period_correlation,
       (SELECT count(*) FROM steps WHERE backwards) AS n_date_reversals
FROM ids
