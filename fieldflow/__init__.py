"""fieldflow: customer reports, path search and football tracking statistics on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (``fieldflow.operators``),
readers and writers for the raw text formats involved (``fieldflow.sources``), column
expressions shared by batch and streaming code (``fieldflow.functions``), Structured
Streaming jobs (``fieldflow.streaming``) and ready-made jobs over a folder of Parquet
tables (``fieldflow.plans``).
"""

__version__ = "0.1.0"
