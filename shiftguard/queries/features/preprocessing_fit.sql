-- uses: train_inputs
SELECT feature AS term, feature, NULL::VARCHAR AS category, NULL::BOOLEAN AS is_fill, fill_value,
       avg(coalesce(x, fill_value)) AS center,
       if(min(x) < max(x), stddev_pop(coalesce(x, fill_value)), 1) AS spread
FROM (SELECT *, coalesce(median(x) OVER (PARTITION BY feature), 0) AS fill_value FROM train_inputs)
GROUP BY feature, fill_value
UNION ALL
SELECT feature || '_' || category, feature, category,
       row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) = 1, NULL, NULL, NULL
FROM train UNPIVOT (category FOR feature IN (transport_mode, origin_region, destination_region, commodity_category))
GROUP BY feature, category
