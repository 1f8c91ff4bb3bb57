"""Batch jobs. Each ``*_sql`` module holds DuckDB reference queries for the matching job module."""
