"""Model evaluation on logged predictions."""
