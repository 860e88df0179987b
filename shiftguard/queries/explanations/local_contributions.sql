-- uses: champion_contributions
SELECT shipment_id, arrived_at, feature, contribution, was_filled, unseen_category
FROM champion_contributions JOIN compared_rows USING (row_no) WHERE feed IS NOT NULL
