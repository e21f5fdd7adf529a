"""Batch jobs on the live ball feed: data quality checks, scorecards, chases and scoring resources."""
