"""Spark ML models for match winners, chases, innings totals, ball outcomes and batting styles."""
