"""Prepare a text corpus for training language models: extract, filter, deduplicate and pack.

Nothing else in the library depends on this package.
"""
