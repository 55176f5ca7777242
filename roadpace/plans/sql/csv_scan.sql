${raw_lines}
