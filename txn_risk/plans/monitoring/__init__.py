"""Scoring service monitoring: traffic, latency, errors, drift and delivery."""
