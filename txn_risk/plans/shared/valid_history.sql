SELECT * FROM @checked_history WHERE errors = ''
