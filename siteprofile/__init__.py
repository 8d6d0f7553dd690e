"""Solar and wind resource profiling on Spark.

The package loads hourly weather archive responses into a site table and a
readings table, and computes resource profiles over them as DataFrame jobs:

- ``sources``: table readers with explicit schemas, archive requests and fetch.
- ``functions``: column expressions shared by the jobs (hour rules, payload parsing).
- ``operators``: DataFrame-to-DataFrame transformations (profiles, audits, series).
- ``plans``: multi-step jobs that write (table creation, loading, exports, upserts).
- ``streaming``: Structured Streaming versions of the load and of running profiles.
- ``jobs``: one entry point per job, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
