SELECT * FROM monitored_shipments
