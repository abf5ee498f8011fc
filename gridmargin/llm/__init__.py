"""Operators that turn a text corpus into training data for language models.

Each operator takes a DataFrame with `doc_id` (integer) and `text` columns and ignores all other
columns, regardless of name. Texts are always processed in full, null text is treated as empty, and
empty input produces an empty result. See `corpus` for how missing and duplicate IDs are handled.
"""
