"""Batch reports and loads, with one package per subject area.

In each package, `jobs` binds tables and default parameters to the transformations in the other
modules, and `sql` holds the DuckDB reference queries that the tests compare results against.
"""
