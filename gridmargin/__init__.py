"""Spark jobs that assess bidding zones against the 70% cross-zonal capacity target."""

__version__ = "0.1.0"
