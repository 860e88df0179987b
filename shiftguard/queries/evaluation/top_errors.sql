-- uses: judged_predictions
SELECT model_name, fold,
       (row_number() OVER (PARTITION BY model_name, fold ORDER BY confidence DESC, shipment_id))::INT AS place,
       shipment_id, if(flagged, 'false_positive', 'false_negative') AS error_type, y_prob, confidence,
       transport_mode, commodity_category, origin_region
FROM (SELECT *, if(flagged, y_prob, 1 - y_prob) AS confidence FROM judged_predictions WHERE outcome IN ('fp', 'fn'))
QUALIFY place <= 20
