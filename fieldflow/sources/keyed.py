"""Tables that are updated by key: a base of all rows and small sets of changed ones.

An update writes only the rows that changed, to a folder of its own, and then records it in the
table's log; readers put the newest row of every key in place of older ones. Rows that don't
change are never written again. Two writers at once lose nothing, as both folders are recorded.
:meth:`KeyedTable.compact` merges everything into a new base when many updates have gathered.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldflow.sources.logs import append_entry, read_entries

# ``covers`` names the folders that a base was merged from; an update covers none.
_LOG = "k INT, folder STRING, is_base BOOLEAN, covers STRING"


class KeyedTable:
    """A stored table with one row per ``keys`` (columns that are never null)."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys

    def _folders(self) -> tuple[str | None, list[str], int]:
        """The current base, the updates that it doesn't hold (oldest first) and the next number."""
        entries = sorted(read_entries(self.spark, self.root, _LOG), key=lambda e: (e["k"], e["folder"]))
        bases = [e for e in entries if e["is_base"]]
        base = bases[-1] if bases else None
        covered = set(base["covers"].split(",")) if base else set()
        return (base and base["folder"], [e["folder"] for e in entries if not e["is_base"]
                                          and e["folder"] not in covered],
                max((e["k"] for e in entries), default=0) + 1)

    def _write(self, rows: DataFrame, k: int, is_base: bool, covers: list[str]) -> None:
        folder = f"v{k:06d}-{uuid.uuid4().hex[:12]}"
        rows.write.mode("errorifexists").parquet(f"{self.root}/{folder}")
        append_entry(self.spark, self.root, {"k": k, "folder": folder, "is_base": is_base,
                                             "covers": ",".join(covers)}, _LOG)

    def exists(self) -> bool:
        base, updates, _ = self._folders()
        return base is not None or bool(updates)

    def read(self) -> DataFrame:
        """The newest row of every key."""
        base, updates, _ = self._folders()
        if base is None and not updates:
            raise FileNotFoundError(f"no table under {self.root}")
        old = self.spark.read.parquet(f"{self.root}/{base}") if base else None
        if not updates:
            return old
        rows = None
        for k, folder in enumerate(updates):
            part = self.spark.read.parquet(f"{self.root}/{folder}").withColumn("_k", F.lit(k))
            rows = part if rows is None else rows.unionByName(part)
        names = [c for c in rows.columns if c != "_k"]
        newest = rows if len(updates) == 1 else rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*[c for c in names if c not in self.keys]), "_k").alias("_row")) \
            .select(*self.keys, "_row.*")
        newest = newest.select(*names)
        if old is None:
            return newest
        return old.join(newest.select(*self.keys), self.keys, "left_anti").select(*names).unionByName(newest)

    def update(self, rows: DataFrame) -> None:
        """Put ``rows`` (one per key) in place of the stored ones and add those with new keys."""
        self._write(rows, self._folders()[2], False, [])

    def compact(self) -> None:
        """Merge all updates into a new base."""
        _, _, k = self._folders()
        covers = [e["folder"] for e in read_entries(self.spark, self.root, _LOG) if not e["is_base"]]
        self._write(self.read(), k, True, covers)
