"""Brute-force reference implementations of the jobs in plain Python, sharing no code with the library.

Each function named after a job takes a :class:`tests.support.Tables` and returns the expected rows as dicts.
"""
