-- The allowed values of the categorical features.
SELECT * FROM (VALUES
    ('transport_mode', ['road', 'sea', 'air', 'rail']),
    ('origin_region', ['Northern Europe', 'Central Europe', 'Southern Europe', 'Asia', 'Americas', 'Africa']),
    ('destination_region', ['Northern Europe', 'Central Europe', 'Southern Europe', 'UK & Ireland']),
    ('commodity_category', ['electronics', 'textiles', 'machinery', 'foodstuffs', 'chemicals', 'pharmaceuticals',
                            'automotive', 'other'])
) AS allowed(feature, categories)
