"""Removal of passages that occur more than once, found with suffix arrays.

A byte goes if it is covered by a string of ``length`` bytes that also starts anywhere else.
One suffix array of a whole corpus can't be cut by machine, so the text is dealt out in a way
that brings equal strings together:

* every string of ``length`` bytes has an *anchor*, its short substring with the least hash
  (the leftmost of equal ones). Equal strings have equal anchors at equal places;
* strings that follow each other mostly share their anchor, so a text falls into *pieces*,
  each the stretch covered by the strings of one anchor;
* pieces are matched by anchor. Most anchors occur once and end there. Equal pieces are counted
  and go on as one;
* what is left are different pieces with a common anchor. They are dealt over shards by anchor,
  and a suffix array of each shard, made by induced sorting, with its permuted common prefixes
  shows which strings occur twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldflow.llm.suffixes import permuted_common_prefixes, suffix_array
from fieldflow.llm.texts import BLOCK_BYTES, byte_blocks, mix
from fieldflow.session import materialize

ANCHOR = 48
SHARD_BYTES = 2_000_000
# No byte of UTF-8 text has this value; it parts the pieces of a shard.
BORDER = 0xFF

_FACTOR = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(2024).integers(0, 1 << 63, 256).astype(np.uint64)


@lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``count`` of an odd factor and of its inverse, modulo 2**64."""
    factors = np.full(count + 1, _FACTOR, dtype=np.uint64)
    inverses = np.full(count + 1, pow(_FACTOR, -1, 1 << 64), dtype=np.uint64)
    factors[0] = inverses[0] = 1
    return np.cumprod(factors), np.cumprod(inverses)


def pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Pieces of all texts of a block: equal strings of ``length`` bytes lie in pieces with
    equal ``anchor`` hashes, at equal distances from the anchor.

    ``piece`` hashes the piece's bytes, ``row`` is its text, ``start`` and ``size`` its place
    there. Where a text repeats itself, equal pieces that follow each other are given once,
    with their number as ``times`` and the end of the last one as ``stop``.
    """
    windows = len(data) - length + 1
    if windows <= 0:
        return {}
    up, down = _powers(max(len(data), BLOCK_BYTES))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[:len(data) - ANCHOR + 1])
    # Least hash among all anchors of a window: the upper half compares, the lower half tells
    # the place and prefers the leftmost.
    least = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    wide, covered = length - ANCHOR + 1, 1
    while 2 * covered <= wide:
        least = np.minimum(least[:-covered], least[covered:])
        covered *= 2
    least = np.minimum(least[:windows], least[wide - covered:wide - covered + windows])
    places = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = np.zeros(windows + 1, dtype=np.int8)
    long = np.flatnonzero(np.diff(offsets) >= length)
    whole[offsets[long]] += 1
    np.subtract.at(whole, offsets[long + 1] - length + 1, 1)
    whole = np.cumsum(whole[:-1]).astype(bool)
    new = np.concatenate([[True], (places[1:] != places[:-1]) | (whole[1:] != whole[:-1])])
    starts = np.flatnonzero(new)
    stops = np.append(starts[1:], windows) + length - 1
    inside = whole[starts]
    starts, stops = starts[inside], stops[inside]
    if not len(starts):
        return {}
    rows = np.searchsorted(offsets, starts, side="right") - 1
    anchors = hashes[places[starts]]
    sizes = stops - starts
    content = mix((sums[stops] - sums[starts]) * down[starts] ^ mix(sizes.astype(np.uint64)))
    again = (anchors[1:] == anchors[:-1]) & (content[1:] == content[:-1]) & (rows[1:] == rows[:-1])
    firsts = np.flatnonzero(np.concatenate([[True], ~again]))
    lasts = np.append(firsts[1:], len(starts)) - 1
    begin = offsets[rows[firsts]]
    return {"anchor": anchors[firsts].view(np.int64), "piece": content[firsts].view(np.int64),
            "row": rows[firsts], "start": starts[firsts] - begin, "size": sizes[firsts],
            "stop": stops[lasts] - begin, "times": lasts - firsts + 1}


def repeated_in_shard(texts: list[bytes], length: int) -> list[tuple[int, int, int]]:
    """Stretches ``(text, start, stop)`` covered by strings that start twice in a shard."""
    data = np.frombuffer(bytes([BORDER]).join(texts) + bytes([BORDER]), dtype=np.uint8)
    order = suffix_array(data)
    shared = permuted_common_prefixes(data, order)
    # A string is repeated if the suffix before or after it in the order begins with it, too.
    twice = shared >= length
    before = np.empty(len(data), dtype=np.int64)
    before[order[1:]], before[order[0]] = order[:-1], order[0]
    twice[before[np.flatnonzero(twice)]] = True
    cuts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    places = np.flatnonzero(twice)
    owners = np.searchsorted(cuts, places, side="right") - 1
    # Common prefixes may run over a border; a string within one text can't.
    fits = places + length < cuts[owners + 1]
    places, owners = places[fits], owners[fits]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(places) > 1) | (np.diff(owners) > 0)])) \
        if len(places) else np.zeros(0, dtype=np.int64)
    ends = np.append(new[1:], len(places)) - 1 if len(new) else new
    return [(int(o), int(a), int(b)) for o, a, b in zip(
        owners[new], places[new] - cuts[owners[new]], places[ends] - cuts[owners[new]] + length,
        strict=True)]


def repeated_spans(docs: DataFrame, length: int = 200, text: str = "text", key: str = "doc_id"
                   ) -> DataFrame:
    """Stretches ``(doc, start, stop)`` of bytes covered by repeated strings; they may overlap."""
    source = docs.select(F.col(key).cast("bigint").alias("doc"),
                         F.col(text).cast("string").alias("text"))
    columns = ["anchor", "piece", "doc", "start", "size", "stop", "times"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, data, offsets in byte_blocks(batch.column(1)):
                found = pieces(data, offsets, length)
                if found:
                    found["doc"] = batch.column(0)[first:stop].take(pa.array(found["row"]))
                    yield pa.RecordBatch.from_arrays([pa.array(found[c]) for c in columns], columns)

    cuttings = source.mapInArrow(cut, ", ".join(f"{c} bigint" for c in columns))
    same = Window.partitionBy("anchor", "piece")
    met = materialize(
        cuttings.withColumn("copies", F.sum("times").over(same))
        .withColumn("nth", F.row_number().over(same.orderBy("doc", "start")))
        .withColumn("all", F.sum("times").over(Window.partitionBy("anchor")))
        .where("all > 1")
        .select("anchor", "doc", "start", "size", "stop", F.expr("copies > 1").alias("repeated"),
                F.expr("nth = 1 and all > copies").alias("sort")))
    counted = met.where("repeated").select("doc", "start", "stop")
    return counted.unionByName(_sort_shards(source, met.where("sort"), length))


def _sort_shards(source: DataFrame, open_: DataFrame, length: int) -> DataFrame:
    """Repeated stretches among different pieces that share an anchor."""
    total = open_.agg(F.sum("size")).first()[0] or 0
    shards = int(total // SHARD_BYTES) + 1
    # An anchor with more pieces than a shard holds is cut into parts, and every two parts
    # meet in a shard of their own.
    parts = open_.groupBy("anchor").agg(F.ceil(F.sum("size") / SHARD_BYTES).alias("parts"))
    part = F.pmod(F.xxhash64("doc", "start"), F.col("parts"))
    placed = open_.join(parts, "anchor").withColumn("part", part)
    usual = placed.where("parts = 1").select(
        "doc", "start", "size", F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"),
        F.lit(0).cast("bigint").alias("low"), F.lit(0).cast("bigint").alias("high"))
    large = placed.where("parts > 1").withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))) \
        .where("part <> other").select(
            "doc", "start", "size", F.col("anchor").alias("shard"),
            (F.least("part", "other") + 1).alias("low"), (F.greatest("part", "other") + 1).alias("high"))
    wanted = usual.unionByName(large).groupBy("doc").agg(
        F.collect_list(F.struct("start", "size", "shard", "low", "high")).alias("pieces"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc", "start", "shard", "low", "high", "bytes"]
        for batch in batches:
            lists = batch.column(2)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            fields = dict(zip(["start", "size", "shard", "low", "high"], lists.flatten().flatten(),
                              strict=True))
            texts = batch.column(1).cast(pa.binary())
            out, row, current = [], -1, b""
            for k, start, size in zip(owner.tolist(), fields["start"].to_pylist(),
                                      fields["size"].to_pylist(), strict=True):
                if k != row:
                    row, current = k, texts[k].as_py()
                out.append(current[start:start + size])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner)), fields["start"], fields["shard"],
                 fields["low"], fields["high"], pa.array(out, pa.binary())], names)

    found = source.join(wanted, "doc").select("doc", "text", "pieces").mapInArrow(
        fetch, "doc bigint, start bigint, shard bigint, low bigint, high bigint, bytes binary")

    def sort(table: pa.Table) -> pa.Table:
        hits = repeated_in_shard(table["bytes"].to_pylist(), length)
        rows = pa.array([h[0] for h in hits], pa.int64())
        begin = table["start"].take(rows).to_numpy()
        return pa.table({"doc": table["doc"].take(rows),
                         "start": begin + np.array([h[1] for h in hits], dtype=np.int64),
                         "stop": begin + np.array([h[2] for h in hits], dtype=np.int64)})

    return found.groupBy("shard", "low", "high") \
        .applyInArrow(sort, "doc bigint, start bigint, stop bigint")


def remove_repeats(docs: DataFrame, length: int = 200, text: str = "text", key: str = "doc_id",
                   keep: list[str] | None = None, whole_characters: bool = False) -> DataFrame:
    """Cut repeated passages out of every text.

    Returns the columns ``keep`` (default: all but the text) with ``kept`` (the bytes that
    stay, end to end), ``n_bytes`` (before), ``n_removed`` and ``n_spans`` (runs removed). A
    null text counts as empty. Copies are judged on the input, so all of them go, the first
    one included. With ``whole_characters`` a character that a cut
    splits goes as a whole. ``key`` must be a unique, non-null integer.
    """
    made = ["kept", "n_bytes", "n_removed", "n_spans"]
    keep = [c for c in (keep if keep is not None else docs.columns)
            if c not in made and (keep is not None or c != text)]
    spans = repeated_spans(docs, length, text, key).groupBy(F.col("doc").alias("_doc")).agg(
        F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("_spans"))
    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(key).cast("bigint").alias("_doc"),
                       F.col(text).cast("string").alias("_text")) \
        .join(spans, "_doc", "left").select(*[F.col(f"`{c}`") for c in keep], "_text", "_spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column(len(keep)).cast(pa.binary()), batch.column(len(keep) + 1)
            kept, sizes, removed, runs = [], [], [], []
            for k in range(batch.num_rows):
                whole = texts[k].as_py() or b""
                parts, at, count = [], 0, 0
                for span in spans[k].as_py() or []:
                    if span["start"] > at or not count:
                        parts.append(whole[at:span["start"]])
                        count += 1
                    at = max(at, span["stop"])
                parts.append(whole[at:])
                if whole_characters and count:
                    parts = [p.decode("utf-8", "ignore").encode() for p in parts]
                kept.append(b"".join(parts))
                sizes.append(len(whole))
                removed.append(len(whole) - len(kept[-1]))
                runs.append(count)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], pa.array(kept, pa.binary()), pa.array(sizes),
                 pa.array(removed), pa.array(runs)], [*keep, *made])

    schema = rows.drop("_text", "_spans").schema.add("kept", "binary").add("n_bytes", "long") \
        .add("n_removed", "long").add("n_spans", "long")
    return rows.mapInArrow(remove, schema)
