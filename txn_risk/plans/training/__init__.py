"""Plans for splitting and sampling the payment history, and for fitting, tuning and comparing models."""
