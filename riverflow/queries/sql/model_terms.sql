-- uses: flow_models
SELECT flow_site, intercept, len(predictors) AS n_terms, unnest(predictors) AS site_id, unnest(slopes) AS slope
FROM flow_models
