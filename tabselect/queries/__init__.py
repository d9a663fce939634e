"""Predefined queries over the flight tables. Each takes a Spark session and a data directory.

Queries that run a job write its outputs to scratch storage. To keep the outputs, call the job directly
with your own path. Where an exact result is defined, a ``*_SQL`` constant next to the query provides the
DuckDB reference implementation that the tests compare against.
"""
