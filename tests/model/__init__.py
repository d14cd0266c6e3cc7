"""Brute-force reference implementations of every job, in unoptimized row-by-row Python.

This package shares no code with the library. Each public job function takes a ``Site`` and returns the expected
rows for the job of the same name, as tuples in the job's column order.
"""
