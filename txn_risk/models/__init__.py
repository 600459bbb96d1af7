"""Fraud model training, and a portable model format for storage and scoring."""
