"""Batch jobs that read and validate source data, then write results or update stored tables."""
