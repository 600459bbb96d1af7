"""Readers and writers for input tables, CSV exports, topics, output tables and the model registry."""
