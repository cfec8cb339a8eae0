"""Prepare text corpora for language-model training.

The operators take documents as a DataFrame with `doc_id` (bigint) and `text`, and work on whole
texts. They only reference other columns by name if their docstring lists them, so extra input columns
can't collide with internal ones. Nothing else in the library depends on this package.
"""
