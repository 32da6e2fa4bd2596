"""Transformations and analyses, organized by domain.

In each domain package, the modules define DataFrame transformations, ``queries`` applies them to the
tables in a data directory, and ``sql`` provides equivalent DuckDB reference queries for the tests.
"""
