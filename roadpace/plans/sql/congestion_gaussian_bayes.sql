SELECT row_id, congested, probability, prediction FROM (${gaussian_scores})
