"""Synthetic test data, unoptimised reference implementations and assertion helpers."""
