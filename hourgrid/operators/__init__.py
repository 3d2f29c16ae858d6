"""Operators: DataFrame transformations that process all symbols at once.

Each takes its input DataFrame as the first argument, so they can be chained with ``DataFrame.transform``.
"""
