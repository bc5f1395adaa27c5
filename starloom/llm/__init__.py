"""Prepare text corpora for training language models: extract, filter, deduplicate, scrub, mix and tokenize.

Operators take and return DataFrames. Per-document operators are column functions, so they need no shuffle,
preserve all other columns, and need no special handling for duplicate rows or empty tables.
Nothing else in the library imports this package.
"""
