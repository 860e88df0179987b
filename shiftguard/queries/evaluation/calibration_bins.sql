-- uses: binned_predictions
SELECT * EXCLUDE bins FROM binned_predictions WHERE bins = 10
