"""Brute-force, pure-Python reference implementations of the jobs that cannot be expressed in SQL.

Each function is named after its job, takes the data directory and yields the expected rows. Only
constants are shared with the library.
"""
