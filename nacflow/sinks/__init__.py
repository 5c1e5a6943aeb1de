"""Sinks: CSV and JSON-lines exports, written by the executors in parallel."""
