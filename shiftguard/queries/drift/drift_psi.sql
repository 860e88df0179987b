-- uses: population_stability
SELECT * FROM population_stability WHERE feature <> 'review_score'
