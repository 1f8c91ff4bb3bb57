"""Structured Streaming jobs.

Each ``start_*`` function takes any streaming DataFrame and returns the running query. The
corresponding job replays a stored table through that query and returns the final result. Each
``*_sql`` module expresses the results of its companion module in plain DuckDB SQL.
"""
