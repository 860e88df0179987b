-- uses: coefficient_table
SELECT model_version, feature, count(*)::INT AS n_terms, sqrt(sum(coefficient ** 2)) AS coefficient_l2,
       sum(coefficient) AS signed_sum
FROM coefficient_table
GROUP BY ALL
