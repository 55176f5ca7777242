SELECT * EXCLUDE (body_bytes, well_formed) FROM (${raw_messages}) WHERE well_formed
