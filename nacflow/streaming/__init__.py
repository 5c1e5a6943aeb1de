"""Structured Streaming feeds: daily accounting counts, per-session
summaries, windowed authentication failures, exactly-once landing of
accounting records, and the new-endpoint feed with its vendor lookup.

Every query keeps its progress and state in a checkpoint folder, so a
stopped query restarts where it left off.  Sinks are either Spark's file
sink (exactly-once through its commit log) or a keyed table written per
micro-batch id (a replayed batch overwrites its own folder; readers keep
the newest batch's row per key).
"""
