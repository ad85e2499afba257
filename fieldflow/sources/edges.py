"""Scanner for raw edge-list text (tab-separated ``src dst``, ``#`` comments)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldflow.functions.text import (field, is_blank, parse_long, split_exact,
                                      strip_carriage_return, trim_space)


def _prepared(lines: DataFrame) -> DataFrame:
    text = trim_space(strip_carriage_return(F.col("line")))
    rows = (lines.select("path", "line_no", "line", text.alias("_text"))
            .where(~is_blank(F.col("_text")) & ~F.col("_text").startswith("#")))
    fields = split_exact(F.col("_text"), "\t")
    return rows.select("path", "line_no", "line", F.size(fields).alias("_n"),
                       parse_long(field(fields, 0)).alias("src"),
                       parse_long(field(fields, 1)).alias("dst"))


def scan_edges(lines: DataFrame) -> DataFrame:
    """Typed directed edges ``(path, line_no, src, dst)`` of every edge line.

    Edge white space and a trailing carriage return are removed; blank and comment
    lines are skipped; further fields after the first two are ignored.
    """
    rows = _prepared(lines)
    return (rows.where((F.col("_n") >= 2) & F.col("src").isNotNull() & F.col("dst").isNotNull())
            .select("path", "line_no", "src", "dst"))


def edge_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that are neither blank, comments nor edges, with the reason."""
    rows = _prepared(lines)
    reason = (F.when(F.col("_n") < 2, F.lit("field_count"))
              .when(F.col("src").isNull() | F.col("dst").isNull(), F.lit("bad_number")))
    return (rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("path", "line_no", "line", "reason"))
