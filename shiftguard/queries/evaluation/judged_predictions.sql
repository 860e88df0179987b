-- uses: usable_predictions
-- Each prediction's outcome at the frozen threshold, with its shipment if there is one.
SELECT *, y_prob >= 0.525 AS flagged,
       if(flagged, if(y_true = 1, 'tp', 'fp'), if(y_true = 1, 'fn', 'tn')) AS outcome
FROM usable_predictions LEFT JOIN (SELECT DISTINCT *, true AS known FROM shipments) USING (shipment_id)
