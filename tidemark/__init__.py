"""tidemark: snapshots, point-in-time restore, change-log replay and table moves
for a sharded database, written as Spark DataFrame and Structured Streaming jobs.

Subpackages:

* ``sources``   -- reading the archive listing, position files, the change log and
  the control tables; versioned Parquet publishing.
* ``functions`` -- column expressions shared by the jobs (log positions, table
  specs, replica states).
* ``operators`` -- DataFrame-to-DataFrame operators (log cuts, apply, as-of choice,
  DDL log merges, routing, move tracking, audits and load reports).
* ``plans``     -- end-to-end jobs built from the operators (restores, table moves).
* ``streaming`` -- Structured Streaming versions of apply, counting and ingest.
* ``jobs``      -- one function per named job, ``(spark, root) -> DataFrame``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
