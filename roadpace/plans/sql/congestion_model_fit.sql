SELECT congested, ${feature_names}[slot] AS feature, class_rows, log_prior, log_theta FROM (${multinomial_model})
