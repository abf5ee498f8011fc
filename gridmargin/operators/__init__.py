"""Reusable DataFrame transformations: assessment methods and skew-safe primitives."""
