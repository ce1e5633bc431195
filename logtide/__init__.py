"""logtide: web access-log and text-stream analytics on Spark DataFrames.

The same DataFrame -> DataFrame operators serve batch backfills and Structured
Streaming jobs.  ``functions`` holds column expressions, ``operators`` holds
table transformations, ``sources`` and ``sinks`` hold connectors,
``streaming`` holds long-running jobs and ``plans`` holds ready-made queries
over a folder of Parquet tables (``python -m logtide list`` shows them).
"""

__version__ = "0.1.0"
