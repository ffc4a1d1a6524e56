"""Jobs that read a folder of tables and compose the operators.

Each job takes ``(spark, tables_dir)`` plus keyword parameters and returns a
DataFrame. ``tables_dir`` holds one ``<name>.parquet`` per input table:
``fills``, ``fear_greed``, ``fear_greed_updates`` and ``regimes``.
"""
