"""Entry points: one function per job, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding ``sites.parquet``, ``responses.parquet``,
``locations.parquet`` and ``weather_hourly.parquet``. Jobs that write put
their output in a fresh folder under the session's ``spark.checkpoint.dir``.
"""
