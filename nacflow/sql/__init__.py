"""Saved Spark SQL queries shipped with the package."""
