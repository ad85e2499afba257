"""Spelling variants of the words of a corpus, grouped under the form used most.

Two words are near if one letter inserted, deleted or replaced turns one into the other.
Then their letter counts differ by a vector of squared length 1 or 2. Such vectors are
compared in blocks: the product of a block's count matrix with its transpose gives all
squared distances at once, and only pairs within 2 have their letters compared.

A block holds the words that share their numbers of letters in ``CLASSES`` classes of
letters, together with those that have one letter more. Every near pair meets in exactly one
block, so blocks stay small however many words of one length there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldflow.llm.texts import byte_blocks, lower_ascii, run_spans, span_hashes
from fieldflow.session import materialize

# Letters fall into classes by code point; more classes make more and smaller blocks.
CLASSES = 8
# Rows of blocks that one task works on together.
SHARD_ROWS = 50_000
# Cells of a distance matrix, or letters of compared pairs, held at a time.
CELLS = 1 << 22


def letter_mask(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to the letters A-Z, a-z and U+00C0 to U+00FF (UTF-8: C3 80 to C3 BF)."""
    lead = data == 0xC3
    mask = lead | (((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z")))
    mask[1:] |= lead[:-1]
    return mask


def count_words(docs: DataFrame, min_length: int = 5, min_count: int = 3, text: str = "text"
                ) -> DataFrame:
    """Every run of letters of at least ``min_length`` characters and how often it occurs.

    Returns ``word`` (A-Z lower-cased) and ``n``, for words found ``min_count`` times or more in
    all texts together. A null or empty text has no words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in byte_blocks(batch.column(0)):
                data = lower_ascii(data)
                starts, ends, _ = run_spans(letter_mask(data), offsets)
                leads = np.concatenate([[0], np.cumsum(data == 0xC3)])
                long = (ends - starts) - (leads[ends] - leads[starts]) >= min_length
                starts, ends = starts[long], ends[long]
                _, first, n = np.unique(span_hashes(data, starts, ends), return_index=True,
                                        return_counts=True)
                whole = data.tobytes()
                words = [whole[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(),
                                                    strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words, pa.binary()).cast(pa.string()), pa.array(n)], ["word", "n"])

    found = docs.select(F.col(text).cast("string")).mapInArrow(count, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _blocks(words: DataFrame) -> DataFrame:
    """Each word once in its own block and once in the block of every class it has letters in.

    ``extra`` is that class (-1 in the word's own block). ``first`` marks one copy per word:
    words with equal numbers of letters in all classes meet in several blocks, and are compared
    in this one.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0)
            sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
            letters = np.frombuffer("".join(words.to_pylist()).encode("latin-1"), dtype=np.uint8)
            rows = np.repeat(np.arange(len(sizes)), sizes)
            counts = np.bincount(rows * CLASSES + letters % CLASSES, minlength=len(sizes) * CLASSES
                                 ).reshape(-1, CLASSES).astype("<i4")
            own = np.arange(len(sizes))
            row, extra = np.nonzero(counts)
            less = counts[row]
            less[np.arange(len(row)), extra] -= 1
            first = np.diff(row, prepend=-1) != 0
            keys = np.concatenate([counts, less])
            yield pa.RecordBatch.from_arrays([
                pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(4 * CLASSES), len(keys), [None, pa.py_buffer(keys.tobytes())]
                ).cast(pa.binary()),
                pa.array(np.concatenate([np.full(len(own), -1), extra]).astype(np.int32)),
                pa.array(np.concatenate([np.zeros(len(own), dtype=bool), first])),
                words.take(pa.array(np.concatenate([own, row]))),
                batch.column(1).take(pa.array(np.concatenate([own, row])))],
                ["block", "extra", "first", "word", "n"])

    return words.select("word", "n").mapInArrow(
        spread, "block binary, extra int, first boolean, word string, n bigint")


def near_pairs(letters: np.ndarray, longer: np.ndarray, extra: np.ndarray, first: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one block that are one edit apart, each pair once.

    ``letters`` holds a word per row, one character a column; rows that aren't ``longer`` have
    one character less, and the last column isn't used.
    """
    codes, at = np.unique(letters[longer], return_inverse=True)
    width = letters.shape[1]
    places = np.searchsorted(codes, letters).clip(max=len(codes) - 1)
    known = codes[places] == letters
    known[~longer, -1] = False
    exact = np.float32 if width < 4000 else np.float64  # squares stay whole numbers
    rows = np.arange(len(letters))[:, None] * len(codes)
    counts = np.bincount((rows + places)[known], minlength=len(letters) * len(codes)
                         ).reshape(len(letters), len(codes)).astype(exact)
    # Letters that no longer word has: such a word is too far from all of these.
    missing = known.sum(axis=1) < np.where(longer, width, width - 1)
    squares = (counts * counts).sum(axis=1)
    squares[missing] = np.inf
    guests = np.flatnonzero(longer)
    step = max(CELLS // len(letters), 1)
    found = [(np.zeros(0, dtype=np.int64),) * 2]
    for k in range(0, len(guests), step):
        part = guests[k:k + step]
        distance = squares[part, None] + squares[None, :] - 2 * (counts[part] @ counts.T)
        a, b = np.nonzero(distance <= 2)
        a = part[a]
        judged = ~longer[b] | (a < b) & ((extra[a] != extra[b]) | first[a])
        a, b = a[judged], b[judged]
        for j in range(0, len(a), max(CELLS // width, 1)):
            x, y = a[j:j + max(CELLS // width, 1)], b[j:j + max(CELLS // width, 1)]
            near = _one_edit(letters[x], letters[y], longer[y])
            found.append((x[near], y[near]))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _one_edit(a: np.ndarray, b: np.ndarray, same_length: np.ndarray) -> np.ndarray:
    """Whether each row of ``a`` is one edit from that of ``b``, which may lack one character."""
    same = a == b
    replaced = (~same).sum(axis=1) == 1
    before = np.logical_and.accumulate(same[:, :-1], axis=1).sum(axis=1)
    after = np.logical_and.accumulate((a[:, 1:] == b[:, :-1])[:, ::-1], axis=1).sum(axis=1)
    return np.where(same_length, replaced, before + after >= a.shape[1] - 1)


def _compare_shard(table: pa.Table) -> pa.Table:
    """Near words of every word within the blocks of one shard: their number and the best."""
    table = table.combine_chunks().sort_by("block")
    keys = table["block"].combine_chunks()
    words = table["word"].to_pylist()
    n = table["n"].to_numpy()
    extra, first = table["extra"].to_numpy(), table["first"].to_numpy()
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    flat = np.frombuffer("".join(words).encode("latin-1") + b"\0", dtype=np.uint8)
    begins = np.cumsum(sizes) - sizes
    cuts = np.flatnonzero(pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)) + 1 \
        if len(keys) > 1 else []
    pairs = [(np.zeros(0, dtype=np.int64),) * 2]
    for lo, hi in zip([0, *cuts], [*cuts, len(words)], strict=True):
        longer = extra[lo:hi] >= 0
        if hi - lo < 2 or not longer.any():
            continue
        width = int(sizes[lo:hi].max())
        letters = flat[begins[lo:hi, None] + np.arange(width)]
        a, b = near_pairs(letters, longer, extra[lo:hi], first[lo:hi])
        pairs += [(a + lo, b + lo), (b + lo, a + lo)]
    src, dst = (np.concatenate(c) for c in zip(*pairs, strict=True))
    # The best is the most frequent one, the smallest on ties.
    ends = np.unique(dst)
    place = np.empty(len(words), dtype=np.int64)
    place[ends[np.argsort(np.array([words[k] for k in ends.tolist()], dtype=object), kind="stable")]] \
        = np.arange(len(ends))
    order = np.lexsort((place[dst], -n[dst], src))
    src, dst = src[order], dst[order]
    own, at, near = np.unique(src, return_index=True, return_counts=True)
    return pa.table({"word": table["word"].take(pa.array(own)), "near": pa.array(near),
                     "best_n": pa.array(n[dst[at]]), "best": table["word"].take(pa.array(dst[at]))})


def near_words(words: DataFrame) -> DataFrame:
    """Words that have near ones: ``word``, their number ``near`` and the most frequent of
    them, ``best``, with its ``best_n`` (the smallest in code-point order on ties).

    ``words`` holds distinct ``word`` and ``n`` as :func:`count_words` returns them.
    """
    shards = words.count() * (CLASSES // 2) // SHARD_ROWS + 1
    rows = _blocks(words).withColumn("shard", F.pmod(F.xxhash64("block"), F.lit(shards)))
    found = rows.groupBy("shard").applyInArrow(
        _compare_shard, "word string, near bigint, best_n bigint, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word")))
    return found.groupBy("word").agg(F.sum("near").alias("near"), best.alias("b")).select(
        "word", "near", (-F.col("b.n")).alias("best_n"), F.col("b.word").alias("best"))


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3,
                      min_ratio: int = 2, text: str = "text") -> DataFrame:
    """Every word of the corpus with the more common form that it may be a variant of.

    A word's ``form`` is its most frequent near word, if that occurs at least ``min_ratio``
    times as often; else null. ``root`` follows forms to the last one, and is the word itself
    without one. Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. Repeated
    rows count as often as they occur; a table without words gives no rows.
    """
    if min_ratio < 2:
        raise ValueError("forms must be at least twice as frequent, or they could run in circles")
    words = materialize(count_words(docs, min_length, min_count, text))
    joined = words.join(near_words(words), "word", "left")
    is_form = F.col("best_n") >= min_ratio * F.col("n")
    forms = materialize(joined.select(
        "word", "n", F.coalesce("near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, F.col("best")).alias("form"), F.when(is_form, F.col("best_n")).alias("form_n")))
    # Each round every word jumps to where its form has got, so the steps double.
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
