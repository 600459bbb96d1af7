"""Scoring with registered models and analysing their behaviour."""
