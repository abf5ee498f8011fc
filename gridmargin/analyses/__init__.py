"""Analyses built on the scoring methods, implemented as DataFrame transformations.

Shared parameter names: `margins` is the output of `compute_valid_margins`, `scores` has one score
per zone and MTU (see `score_by_min_ratio`), `prices` has one price per zone and timestamp (see
`clean_prices`), and `members` holds the price groups (see `build_membership_lookup`).
"""
