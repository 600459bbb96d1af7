"""Batch jobs that apply operators and write their results."""
