SELECT * EXCLUDE (errors) FROM @csv_scan WHERE errors = ''
