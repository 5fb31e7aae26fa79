"""shelfspark: a PySpark engine for a retail sales warehouse.

Validates a flat sales feed, loads it into a snowflake warehouse, checks the
warehouse's declared rules, applies keyed changes on immutable Parquet files
and serves a flattened sales view with reports.  See ``shelfspark.jobs``.
"""
