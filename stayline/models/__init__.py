"""Churn models on MLlib: preparation, training, evaluation, scoring and explanation."""
