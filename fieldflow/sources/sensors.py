"""Scanner for raw sensor recordings: 13 comma-separated integers per line, no header.

Field order: sensor_id, ts_ps (64-bit), x, y, z, velocity, acceleration, vx, vy, vz,
ax, ay, az (32-bit). A trailing carriage return is removed and blank lines are
skipped; every field is trimmed and must be a whole number in range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldflow.functions.text import (field, is_blank, parse_int, parse_long, split_exact,
                                      strip_carriage_return)
from fieldflow.schemas import SAMPLE_FIELDS


def _parsed(lines: DataFrame) -> DataFrame:
    text = strip_carriage_return(F.col("line"))
    rows = lines.select("path", "line_no", "line", text.alias("_text")) \
        .where(~is_blank(F.col("_text")))
    fields = split_exact(F.col("_text"), ",")
    values = [(parse_long if i < 2 else parse_int)(field(fields, i)).alias(name)
              for i, name in enumerate(SAMPLE_FIELDS)]
    all_parse = F.lit(True)
    for name in SAMPLE_FIELDS:
        all_parse = all_parse & F.col(name).isNotNull()
    typed = rows.select("path", "line_no", "line", F.size(fields).alias("_n"), *values)
    reason = (F.when(F.col("_n") != len(SAMPLE_FIELDS), F.lit("field_count"))
              .when(~all_parse, F.lit("bad_number")))
    return typed.withColumn("reason", reason)


def scan_samples(lines: DataFrame) -> DataFrame:
    """Typed samples ``(path, line_no, sensor_id, ts_ps, ...)`` of every good line."""
    return _parsed(lines).where(F.col("reason").isNull()) \
        .select("path", "line_no", *SAMPLE_FIELDS)


def sample_quarantine(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not good samples, with the raw text and the reason."""
    return _parsed(lines).where(F.col("reason").isNotNull()) \
        .select("path", "line_no", "line", "reason")
