"""Scalar expression builders that use only Spark's built-in functions.

Each takes SQL expression strings and returns one, for use in ``selectExpr``, ``where`` or
``expr``. A grid with 16 metrics needs on the order of a thousand operators; building them as
strings takes a few JVM calls instead of one per operator.
"""
