WITH terms AS (
    SELECT model_version, 'numeric' AS kind, unnest(numeric_terms, recursive := true) FROM linear_models
    UNION ALL BY NAME
    SELECT model_version, 'categorical' AS kind, unnest(category_terms, recursive := true) FROM linear_models
)
SELECT model_version, concat_ws('_', feature, category) AS term, feature, kind,
       concat_ws(' = ', feature, category) AS display_name, coefficient,
       coefficient / spread AS coefficient_original_unit,
       if(coefficient > 0, 'higher_review_score', 'lower_review_score') AS direction,
       (row_number() OVER (PARTITION BY model_version ORDER BY abs(coefficient) DESC, term))::INT AS place
FROM terms
