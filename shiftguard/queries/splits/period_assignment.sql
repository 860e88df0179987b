-- uses: valid_shipments
SELECT shipment_id, event_date::DATE AS event_date, row_index,
       CASE WHEN row_index < 45 * n // 100 THEN 0
            WHEN row_index < 45 * n // 100 + n // 5 THEN 1
            WHEN row_index < 45 * n // 100 + 2 * (n // 5) THEN 2 ELSE 3 END AS assigned_period
FROM (SELECT *, row_number() OVER (ORDER BY event_date, shipment_id) - 1 AS row_index, count(*) OVER () AS n
      FROM valid_shipments)
