"""Text renderings of shortest-path rows ``(source, vertex, path, distance)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def compact_line() -> Column:
    """``source | vertex | id,id,id | distance``; unreachable: empty path and ``inf``."""
    return F.concat_ws(
        " | ",
        F.col("source").cast("string"),
        F.col("vertex").cast("string"),
        F.coalesce(F.array_join(F.col("path").cast("array<string>"), ","), F.lit("")),
        F.coalesce(F.col("distance").cast("string"), F.lit("inf")),
    )


def padded_line() -> Column:
    """Fixed-width line: vertex padded to 5 and the ``, ``-joined path to 80 characters.

    Longer values are not cut. Unreachable vertices show an empty path padded to 80
    spaces and ``INFINITY``.
    """
    return F.format_string(
        "%s | %-5s | %-80s | %s",
        F.col("source").cast("string"),
        F.col("vertex").cast("string"),
        F.coalesce(F.array_join(F.col("path").cast("array<string>"), ", "), F.lit("")),
        F.coalesce(F.col("distance").cast("string"), F.lit("INFINITY")),
    )
