"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

Read-only views return their result DataFrame.  Jobs that change tables
write new snapshots with ``sources.publish`` and return their per-request
outcomes.  Some views carry a DuckDB SQL statement that states the same
result over the same tables; the test suite compares the two.
"""
