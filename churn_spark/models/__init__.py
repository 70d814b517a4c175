"""Churn model definitions, training, persistence and scoring."""
