"""Quality classifier: gradient-boosted trees over document statistics.

Statistics of a text's bytes and words feed shallow trees that are grown on histograms of
the values. The grown trees are complete and lie flat in arrays, so that whole batches of
documents walk down all trees at once in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldflow.llm.texts import byte_blocks, is_space_table, mix, span_hashes, word_spans

FEATURES = ["log_bytes", "log_words", "word_length", "upper", "digits", "spaces", "stops",
            "symbols", "wide", "line_breaks", "short_words", "lone_marks", "distinct_words",
            "distinct_pairs", "same_as_before", "top_word", "upper_words"]

SPACE = is_space_table()
# Byte classes: each row of the table is 1 for the bytes of one class.
CLASSES = np.zeros((6, 256), dtype=np.float32)
CLASSES[0, ord("A"):ord("Z") + 1] = 1
CLASSES[1, ord("0"):ord("9") + 1] = 1
CLASSES[2, SPACE] = 1
CLASSES[3, list(b".,;:?'\"()-")] = 1
CLASSES[4, 0x80:] = 1
CLASSES[5, ord("\n")] = 1
SYMBOL = np.array([33 <= b < 127 and not chr(b).isalnum() and chr(b) not in ".,;:?'\"()-"
                   for b in range(256)])


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; null and empty texts give zeros."""
    table = np.zeros((len(texts), len(FEATURES)), dtype=np.float32)
    for first, stop, data, offsets in byte_blocks(texts):
        rows, sizes = stop - first, np.diff(offsets)
        full = np.flatnonzero(sizes)
        if not len(full):
            continue
        out = np.zeros((rows, len(FEATURES)))
        per_byte = lambda flags: np.add.reduceat(flags, offsets[full], dtype=np.float64) / sizes[full]
        out[full, 0] = np.log1p(sizes[full])
        for column, kind in ((3, 0), (4, 1), (5, 2), (6, 3), (8, 4), (9, 5)):
            out[full, column] = per_byte(CLASSES[kind][data])
        out[full, 7] = per_byte(SYMBOL[data])
        starts, ends, docs = word_spans(data, offsets, SPACE)
        if len(starts):
            words = np.bincount(docs, minlength=rows)
            some = np.maximum(words, 1)
            share = lambda flags: np.bincount(docs[flags], minlength=rows) / some
            lengths = ends - starts
            hashes = span_hashes(data, starts, ends)
            out[:, 1] = np.log1p(words)
            out[:, 2] = np.bincount(docs, weights=lengths, minlength=rows) / some
            out[:, 10] = share(lengths <= 3)
            out[:, 11] = share((lengths == 1) & SYMBOL[data[starts]])
            out[:, 12], out[:, 15] = _distinct(hashes, docs, rows)
            follows = np.flatnonzero(docs[1:] == docs[:-1])
            pairs = mix(hashes[follows] ^ mix(hashes[follows + 1]))
            out[:, 13], _ = _distinct(pairs, docs[follows], rows)
            same = follows[hashes[follows] == hashes[follows + 1]]
            out[:, 14] = np.bincount(docs[same], minlength=rows) / some
            out[:, 16] = share((data[starts] - 65 < 26) & (data[ends - 1 - (lengths > 3)] < 91))
        table[first:stop] = out
    return table


def _distinct(hashes: np.ndarray, docs: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values over all values, and the commonest value's share, per document."""
    keys = np.sort((docs.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    totals = np.maximum(np.bincount(docs, minlength=rows), 1)
    if not len(keys):
        return np.zeros(rows), np.zeros(rows)
    firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    owners = (keys[firsts] >> np.uint64(40)).astype(np.int64)
    most = np.zeros(rows)
    np.maximum.at(most, owners, np.diff(np.concatenate([firsts, [len(keys)]])))
    return np.bincount(owners, minlength=rows) / totals, most / totals


@dataclass
class Trees:
    """Complete trees of one depth: ``feature`` and ``threshold`` hold the inner nodes level
    by level, ``leaf`` the log-odds each leaf adds to ``base``."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, table: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(table), self.base)
        rows = np.arange(len(table))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(table), dtype=np.int64)
            while inner and node[:1].size and node[0] < inner:
                node = 2 * node + 1 + (table[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(table: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4,
        rate: float = 0.15, bins: int = 64, ridge: float = 5.0) -> Trees:
    """Grow boosted trees for a 0/1 label; with no row or one label, a constant."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(share / (1 - share)))
    inner, leaves = (1 << depth) - 1, 1 << depth
    if len(labels) < 2 or labels.min() == labels.max():
        return Trees(base, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, leaves)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]).astype(np.float32))
             for column in table.T]
    binned = np.stack([np.searchsorted(e, column, side="left")
                       for e, column in zip(edges, table.T, strict=True)], axis=1)
    features = table.shape[1]
    total = np.full(len(labels), base)
    grown = []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        node = np.zeros(len(labels), dtype=np.int64)
        for level in range(depth):
            wide, first = 1 << level, (1 << level) - 1
            best = np.zeros(wide)
            cut = np.full(wide, bins)
            for f in range(features):
                cells = (node - first) * bins + binned[:, f]
                g = np.bincount(cells, slope, wide * bins).reshape(wide, bins)
                h = np.bincount(cells, bend, wide * bins).reshape(wide, bins)
                left_g, left_h = g.cumsum(1)[:, :-1], h.cumsum(1)[:, :-1]
                all_g, all_h = g.sum(1)[:, None], h.sum(1)[:, None]
                gain = left_g ** 2 / (left_h + ridge) - all_g ** 2 / (all_h + ridge) \
                    + (all_g - left_g) ** 2 / (all_h - left_h + ridge)
                gain[:, len(edges[f]):] = 0
                at = gain.argmax(1)
                better = gain[np.arange(wide), at] > best + 1e-9
                best[better] = gain[np.arange(wide), at][better]
                cut[better] = at[better]
                feature[first:first + wide][better] = f
            split = np.flatnonzero(cut < bins)
            threshold[first + split] = [edges[feature[first + k]][cut[k]] for k in split]
            node = 2 * node + 1 + (binned[np.arange(len(node)), feature[node]] > cut[node - first])
        g = np.bincount(node - inner, slope, leaves)
        h = np.bincount(node - inner, bend, leaves)
        leaf = rate * g / (h + ridge)
        total += leaf[node - inner]
        grown.append((feature, threshold, leaf))
    return Trees(base, *(np.array(x) for x in zip(*grown, strict=True)))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id",
          text: str = "text", max_rows: int = 30_000) -> Trees:
    """Fit on at most about ``max_rows`` labelled documents, drawn by a hash of the key.

    Labels that are null are left out; of a key labelled twice, the greatest label counts.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()) \
        .groupBy(key).agg(F.max(F.col(label)).cast("double").alias("_label"))
    share = min(1.0, max_rows / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) < int(share * 1_000_000))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = statistics(batch.column(0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(table), pa.list_(pa.float32())), batch.column(1)], ["table", "label"])

    rows = docs.select(key, F.col(text).cast("string").alias("_text")).join(drawn, key) \
        .select("_text", "_label").mapInArrow(measure, "table array<float>, label double") \
        .toArrow()
    table = np.array(rows["table"].combine_chunks().values.to_numpy(), dtype=np.float32) \
        .reshape(-1, len(FEATURES))
    found = rows["label"].to_numpy()
    # The order of rows depends on the cluster; the trees must not.
    order = np.lexsort([*table.T, found])
    return fit(table[order], found[order])


def score(docs: DataFrame, trees: Trees, text: str = "text", keep: list[str] | None = None
          ) -> DataFrame:
    """Add ``score``, the probability that a text is labelled 1, to the columns ``keep``
    (default: all). Null texts score like empty ones. An input column ``score`` is replaced."""
    keep = [c for c in (keep if keep is not None else docs.columns) if c != "score"]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = trees.score(statistics(batch.column(batch.num_columns - 1)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found)], names)

    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(text).cast("string").alias("_text"))
    names = [*keep, "score"]
    return rows.mapInArrow(rate, rows.drop("_text").schema.add("score", "double"))
