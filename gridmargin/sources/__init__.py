"""Readers for constraint, price and interconnector source data."""
