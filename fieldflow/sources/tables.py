"""Reading the Parquet tables and raw text files a job works on."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldflow.operators.small import broadcast_if_small


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


# A split of a file gives one row of the table that numbers lines.
MAX_BROADCAST_SPLITS = 2_000_000


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read raw text files of any size, also in subfolders, as ``(path, line_no, line)`` rows.

    Lines end with a line feed and are numbered from 1 in each file. Large files are split over
    many tasks: a first pass counts the lines of every split, so that each knows how many lines
    come before it. The second reads the same splits again, in the same order.
    """
    files = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(paths)
    rows = files.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"), F.col("value").alias("line"))
    splits = rows.groupBy("path", "_split").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("path").orderBy("_split")) - F.col("_n")
    places = splits.select("path", "_split", (before - F.col("_first")).alias("_shift"))
    return rows.join(broadcast_if_small(places, MAX_BROADCAST_SPLITS), ["path", "_split"]) \
        .select("path", (F.col("_row") + F.col("_shift") + 1).alias("line_no"), "line")


def read_raw_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Raw lines ``(path, line_no, line)`` of the table ``name``, or, if there is no such table, of
    the text files in the folder ``<data_dir>/<name>``."""
    try:
        return read_table(spark, data_dir, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return read_text_lines(spark, f"{data_dir.rstrip('/')}/{name}")


def read_delimited(spark: SparkSession, paths: str | list[str], schema, sep: str = "|",
                   strict: bool = True) -> DataFrame:
    """Read headerless delimited files with a fixed, positional schema.

    Text fields keep their edge spaces. With ``strict`` a line that does not fit the
    schema fails the job; otherwise such fields read as NULL.
    """
    return (spark.read.schema(schema)
            .option("header", "false").option("sep", sep).option("quote", "\u0000")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("dateFormat", "yyyy-MM-dd")
            .option("mode", "FAILFAST" if strict else "PERMISSIVE")
            .csv(paths))
