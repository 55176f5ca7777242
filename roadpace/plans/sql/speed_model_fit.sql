SELECT unnest(['intercept'] || ${feature_names}) AS term, unnest([intercept] || weights) AS coefficient FROM (${per_second_model})
