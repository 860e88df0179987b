SELECT feed, batch_no, count(*) AS batch_size FROM monitored_shipments GROUP BY ALL
