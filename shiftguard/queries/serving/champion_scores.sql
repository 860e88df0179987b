-- uses: champion_contributions
SELECT row_no, shipment_id, feed, batch_no, model_version, 1 / (1 + exp(-(intercept + total))) AS review_score,
       review_score >= threshold AS flagged
FROM (SELECT row_no, sum(contribution ORDER BY feature) AS total FROM champion_contributions GROUP BY row_no)
JOIN compared_rows USING (row_no) JOIN linear_models ON is_champion
