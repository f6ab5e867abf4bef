"""End-to-end jobs. Each public job takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the input tables (``stop_events``, ``trips``, ``stop_times``,
``service_calendar``, ``partition_index``, ``manifest``, ``alert_snapshots``), each a
Parquet file or folder. Jobs that store tables write under a fresh folder inside the
session's shared ``spark.checkpoint.dir``.
"""
