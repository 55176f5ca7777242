WITH raw AS (${raw_lines})
${typed}
