"""Append-only log tables that record finished steps of a job.

A step (a search round, a table version) writes its output to a folder of its own
and is then recorded by appending one row to ``<root>/_log``. Readers trust only
logged folders: output of a step cut short by a stop is never logged and so never
read, and nothing has to be deleted or overwritten to recover.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

LOG_FOLDER = "_log"


def log_path(root: str) -> str:
    return f"{root.rstrip('/')}/{LOG_FOLDER}"


def append_entry(spark: SparkSession, root: str, entry: dict, schema: str) -> None:
    """Record one finished step under ``root``."""
    fields = [part.strip().split(" ", 1) for part in schema.split(",")]
    row = spark.range(0, 1, 1, numPartitions=1).select(*[F.lit(entry[name]).cast(dtype).alias(name)
                                  for name, dtype in fields])
    row.write.mode("append").parquet(log_path(root))


def read_entries(spark: SparkSession, root: str, schema: str) -> list[Row]:
    """All recorded steps under ``root`` (an empty list when nothing was recorded)."""
    try:
        return spark.read.schema(schema).parquet(log_path(root)).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
