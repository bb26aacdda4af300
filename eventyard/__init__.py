"""eventyard: Spark jobs for mobile-app event ETL, device profiles and web-log analytics.

The package is a set of ``DataFrame -> DataFrame`` functions and ``Column``
expressions, with readers and writers at the edges:

* ``functions``  column expressions (strings, dates, JSON, URLs)
* ``sources``    file, table, cell-store, sequence-file and JDBC readers/writers
* ``operators``  general relational building blocks and table layout helpers
* ``plans``      the domain jobs: app events, tags, device profiles, access logs
* ``streaming``  Structured Streaming versions of the ingest and log jobs
* ``jobs``       table-level entry points ``fn(spark, data_dir)`` that load the
                 raw tables from a folder of Parquet files and run one job
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs", "session"]
