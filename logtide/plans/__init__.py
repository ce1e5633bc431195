"""Ready-made queries: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the service's Parquet tables (``access_log.parquet``,
``text_events.parquet`` and so on).  Jobs that write tables place them under
the session's shared folder (see :mod:`logtide.session`).
"""
