"""Unoptimized pure-Python reference implementations of jobs that cannot be expressed in SQL.

Each function is named after its job, takes the source directory, and yields the expected rows.
"""
