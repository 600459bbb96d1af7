"""Plans that run the streaming jobs over archived topics and logs."""
