"""Metrics, boosting and matrix jobs."""
