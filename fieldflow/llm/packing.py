"""Tokenised documents packed into training sequences of a fixed length.

Words are encoded once per worker and looked up from then on. Documents longer than a
sequence are cut; the pieces are packed by the sum-of-squares rule: each goes where the
squared numbers of open sequences per free length sum up to the least, which keeps many
different gaps at hand for the pieces to come.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldflow.llm.texts import byte_blocks, is_space_table, span_hashes
from fieldflow.session import materialize

# Pieces packed together by one task.
SHARD_PIECES = 50_000

SPACE, LETTER, DIGIT, MARK, STICKY = range(5)


def _byte_classes() -> np.ndarray:
    classes = np.full(256, MARK, dtype=np.int8)
    classes[is_space_table()] = SPACE
    classes[[b for b in range(128) if chr(b).isalpha()]] = LETTER
    classes[[b for b in range(128) if chr(b).isdigit()]] = DIGIT
    classes[0x80:] = STICKY
    classes[ord("'")] = STICKY
    return classes


CLASSES = _byte_classes()


def units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of every unit that can be encoded by itself.

    Units end at white space, between letters, marks and digits, and after every digit. An
    apostrophe or a character outside ASCII stays with its neighbours, as contractions and
    combining characters need them; the accented letters U+00C0 to U+00FF count as letters.
    """
    classes = CLASSES[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    classes[lead] = classes[lead + 1] = LETTER
    here = np.concatenate([classes, [SPACE]])
    before = np.concatenate([[SPACE], classes])
    differs = (here != before) & ((here < STICKY) & (before < STICKY) | (here == SPACE)
                                  | (before == SPACE))
    cut = differs | ((here == DIGIT) & (before == DIGIT))
    cut[offsets] = True
    cuts = np.flatnonzero(cut)
    starts, ends = cuts[:-1], cuts[1:]
    real = classes[starts] != SPACE if len(starts) else np.zeros(0, dtype=bool)
    starts, ends = starts[real], ends[real]
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def is_plain(unit: str) -> bool:
    """Whether a unit is one word for any tokenizer: letters up to U+00FF, or ASCII digits."""
    return unit.isalnum() and (unit.isascii() or unit.isalpha() and max(unit) <= "\u00ff")


class WordEncoder:
    """Token ids of many words, each encoded only once until ``max_words`` are known.

    It suits tokenizers that drop white space and encode words apart from each other.
    """

    def __init__(self, tokenizer, split=units, max_words: int = 2_000_000):
        self.tokenizer = tokenizer
        self.split = split
        self.specials = [t.content.encode() for t in
                         self.tokenizer.get_added_tokens_decoder().values()]
        self.max_words = max_words
        # Which ids end a word, if the vocabulary marks them.
        self.word_end = None
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            self.word_end = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
            self.word_end[[i for t, i in tokenizer.get_vocab().items() if t.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.firsts = np.zeros(0, dtype=np.int64)
        self.sizes = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        if len(self.known) + len(words) > self.max_words:
            self._forget()
        plain = np.array([self.word_end is not None and is_plain(w) for w in words], dtype=bool)
        joined, joined_sizes = self._encode_joined(list(compress(words, plain)))
        found = self.encode_words(list(compress(words, ~plain)))
        sizes = np.concatenate([joined_sizes, np.array([len(x) for x in found], dtype=np.int64)])
        flat = np.array([i for x in found for i in x], dtype=np.uint32)
        firsts = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, joined, flat])
        known = np.concatenate([self.known, hashes[plain], hashes[~plain]])
        order = np.argsort(known, kind="stable")  # three sorted runs
        self.known = known[order]
        self.firsts = np.concatenate([self.firsts, firsts])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]

    def _encode_joined(self, words: list[str], together: int = 256) -> tuple[np.ndarray, np.ndarray]:
        """Ids of plain words end to end, and how many each has.

        Many words go into one text, which costs half as much; the last id of each ends a word.
        """
        texts = [" ".join(words[k:k + together]) for k in range(0, len(words), together)]
        found = [np.array(e.ids, dtype=np.uint32) for e in
                 self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate([*found, np.zeros(0, dtype=np.uint32)])
        last = np.flatnonzero(self.word_end[ids]) if words else np.zeros(0, dtype=np.int64)
        if len(last) != len(words):
            raise ValueError(f"{len(words)} words were encoded as {len(last)}")
        return ids, np.diff(last, prepend=-1)

    def encode_words(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts of a block, end to end, and where each text's ids start."""
        whole = data.tobytes()
        if any(s in whole for s in self.specials):
            # Special tokens span several units, so such a block is encoded text by text.
            found = [self.tokenizer.encode(whole[a:b].decode("utf-8", "replace"),
                                           add_special_tokens=False).ids
                     for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            sizes = [len(x) for x in found]
            return (np.array([i for x in found for i in x], dtype=np.uint32),
                    np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))
        starts, ends, docs = self.split(data, offsets)
        hashes, first, which = np.unique(span_hashes(data, starts, ends), return_index=True,
                                         return_inverse=True)
        at = self._find(hashes)
        new = np.flatnonzero(at < 0)
        if len(new):
            if len(self.known) + len(new) > self.max_words:
                new = np.arange(len(hashes))
            self._learn(hashes[new], [whole[a:b].decode("utf-8", "replace") for a, b in zip(
                starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)])
            at = self._find(hashes)
        at = at[which]
        sizes = self.sizes[at]
        ends_at = np.cumsum(sizes)
        total = int(ends_at[-1]) if len(ends_at) else 0
        ids = self.ids[np.repeat(self.firsts[at] - (ends_at - sizes), sizes) + np.arange(total)]
        per_doc = np.bincount(docs, weights=sizes, minlength=len(offsets) - 1).astype(np.int64)
        return ids, np.concatenate([[0], np.cumsum(per_doc)])

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.known):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, at, -1)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder; it keeps its words from task to task."""
    return WordEncoder(Tokenizer.from_file(path))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                 with_ids: bool = False, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode every whole text, end it with ``end_id`` and cut it into pieces of ``capacity``.

    Returns ``key``, ``piece`` (from 0), ``start`` (ids of the text before it), ``length`` and
    ``ids_crc32`` (over little-endian 32-bit ids), and with ``with_ids`` the ``ids`` themselves.
    A null text is empty: its one piece holds the end alone. ``tokenizer`` is the path of a
    tokenizers file that drops white space; every worker must be able to read it.
    """
    names = [key, "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for first, stop, data, offsets in byte_blocks(batch.column(1)):
                ids, cuts = encoder.encode(data, offsets)
                ids = np.insert(ids, cuts[1:], end_id).astype("<u4")
                cuts = cuts + np.arange(len(cuts))
                counts = -(-np.diff(cuts) // capacity)
                rows = np.repeat(np.arange(stop - first), counts)
                piece = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
                begin = piece * capacity
                length = np.minimum(np.diff(cuts)[rows] - begin, capacity)
                at = cuts[rows] + begin
                view = memoryview(ids).cast("B")
                sums = [zlib.crc32(view[4 * a:4 * b]) for a, b in zip(
                    at.tolist(), (at + length).tolist(), strict=True)]
                columns = [batch.column(0)[first:stop].take(pa.array(rows)), pa.array(piece.astype(np.int32)),
                           pa.array(begin), pa.array(length), pa.array(sums, pa.int64())]
                if with_ids:  # the pieces lie end to end
                    columns.append(pa.ListArray.from_arrays(
                        pa.array(np.append(at, cuts[-1]).astype(np.int32)),
                        pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"`{key}` bigint, piece int, start bigint, length bigint, ids_crc32 bigint" \
        + ", ids array<int>" * with_ids
    return docs.select(F.col(key).cast("bigint"), F.col(text).cast("string")).mapInArrow(
        encode, schema)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sum-of-squares packing of pieces: the sequence and offset of each, and their number.

    The longest pieces go first. Of the open sequences that have room (and a new one) the
    choice falls on the one that leaves the least sum, over all free lengths, of the squared
    number of open sequences with it; on a tie, on the fullest.
    """
    open_ = np.zeros(capacity + 1, dtype=np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence = np.empty(len(lengths), dtype=np.int64)
    offset = np.empty(len(lengths), dtype=np.int64)
    made = 0
    for k in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[k])
        # Moving a sequence from gap g to gap g - size changes the sum by this much (halved).
        change = open_[:capacity - size] - open_[size:capacity] + 1.0
        if len(change):
            change[0] = 0.5 - open_[size]
            change[open_[size:capacity] == 0] = np.inf
        rest = int(change.argmin()) if len(change) else 0
        new = open_[capacity - size] + 0.5 if size < capacity else 0.0
        if len(change) and change[rest] <= new:
            gap = rest + size
            at = waiting[gap].pop()
            open_[gap] -= 1
        else:
            gap, at = capacity, made
            made += 1
        sequence[k], offset[k] = at, capacity - gap
        if gap > size:
            waiting[gap - size].append(at)
            open_[gap - size] += 1
    return sequence, offset, made


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Pieces are dealt at random over shards of about ``SHARD_PIECES`` that are packed apart, so
    no task sees more; each shard leaves only its last few sequences part empty. Their ``ids``,
    if they have any, are joined to the places found, so that no task holds those of a shard.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    if "ids" in names:
        rows = materialize(pieces.withColumn("_row", F.monotonically_increasing_id()))
        placed = _pack_lengths(rows.drop("ids"), capacity).select("_row", "sequence_id", "offset")
        return rows.select("_row", *[F.col(f"`{c}`") for c in names]).join(placed, "_row").drop("_row")
    return _pack_lengths(materialize(pieces), capacity)


def _pack_lengths(pieces: DataFrame, capacity: int) -> DataFrame:
    shards = pieces.count() // SHARD_PIECES + 1
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]

    def run(table: pa.Table) -> pa.Table:
        sequence, offset, _ = place(table["length"].to_numpy(), capacity)
        shard = table["_shard"][0].as_py()
        return table.select(names).append_column("sequence_id", pa.array(sequence + (shard << 32))) \
            .append_column("offset", pa.array(offset))

    rows = pieces.select(*[F.col(f"`{c}`") for c in names]) \
        .withColumn("_shard", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in names if c != "_row"]),
                                     F.lit(shards)))
    return rows.groupBy("_shard").applyInArrow(
        run, rows.drop("_shard").schema.add("sequence_id", "long").add("offset", "long"))
