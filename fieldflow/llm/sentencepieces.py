"""SentencePiece models run by the tokenizers library.

The model file is read field by field, and normaliser, marker for spaces, piece scores or
merges, and byte fallback are rebuilt from it. Every new word, or every text where words can't
be encoded apart, is encoded by the original library, too, so that a difference between the two
never passes unnoticed.
"""

from __future__ import annotations

import logging
import math
import re
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, normalizers

from fieldflow.llm.packing import WordEncoder
from fieldflow.llm.texts import byte_blocks

LOG = logging.getLogger(__name__)

MARKER = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and contents of the fields of a protobuf message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    while at < len(message):
        key = number()
        size = {1: 8, 5: 4}.get(key & 7)
        if key & 7 == 0:
            yield key >> 3, number()
            continue
        size = number() if size is None else size
        yield key >> 3, message[at:at + size]
        at += size


@dataclass
class Model:
    """What a SentencePiece model file holds, as far as encoding needs it."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    kind: int = UNIGRAM
    charsmap: bytes = b""
    prefix: bool = True
    squeeze: bool = True

    @classmethod
    def parse(cls, content: bytes) -> Model:
        model = cls([], [], [])
        for field, value in fields(content):
            if field == 1:
                piece = dict(fields(value))
                model.pieces.append(piece[1].decode())
                model.scores.append(struct.unpack("<f", piece.get(2, b"\0\0\0\0"))[0])
                model.kinds.append(piece.get(3, NORMAL))
            elif field == 2:
                model.kind = dict(fields(value)).get(3, UNIGRAM)
            elif field == 3:
                rules = dict(fields(value))
                model.charsmap = rules.get(2, b"")
                model.prefix, model.squeeze = bool(rules.get(3, 1)), bool(rules.get(4, 1))
        return model

    def tokenizer(self) -> Tokenizer:
        """The same encoding by the tokenizers library, without the space put before a text."""
        # Only these are looked for in a text. Others get a name with a plain space, which no
        # normalised text has; bytes keep theirs, as the library finds them by name.
        found = [p if kind in (NORMAL, USER, BYTE) else f" {p}"
                 for p, kind in zip(self.pieces, self.kinds, strict=True)]
        ids = {piece: k for k, piece in enumerate(self.pieces)}
        unknown = self.kinds.index(UNKNOWN)
        by_bytes = BYTE in self.kinds
        if self.kind == BPE:
            usable = {p for p, kind in zip(self.pieces, self.kinds, strict=True) if kind in (NORMAL, USER)}
            # A merge ranks by the score of the piece it makes.
            ranked = sorted((p for p in usable if len(p) > 1), key=lambda p: (-self.scores[ids[p]], ids[p]))
            merges = [(p[:k], p[k:]) for p in ranked for k in range(1, len(p))
                      if p[:k] in usable and p[k:] in usable]
            model = models.BPE(ids, merges, unk_token=self.pieces[unknown], fuse_unk=True,
                               byte_fallback=by_bytes)
        elif self.kind == UNIGRAM:
            model = models.Unigram(list(zip(found, self.scores, strict=True)), unknown, by_bytes)
        else:
            raise ValueError(f"model type {self.kind} is neither unigram (1) nor BPE (2)")
        tokenizer = Tokenizer(model)
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.squeeze:
            steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Replace(Regex(r" \z"), "")]
            if not self.prefix:
                steps.append(normalizers.Replace(Regex(r"\A "), ""))
        tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
        return tokenizer

    def has_separate_words(self) -> bool:
        """Whether a text's words can be encoded apart: no piece spans them, all spaces stay."""
        return self.prefix and not self.squeeze \
            and not any(re.search(f"[^{MARKER}]{MARKER}", p) for p in self.pieces)

    def piece_bytes(self) -> list[bytes]:
        """What each id stands for in a decoded text."""
        return [bytes([int(p[3:5], 16)]) if kind == BYTE else b"" if kind == CONTROL
                else " ⁇ ".encode() if kind == UNKNOWN else p.replace(MARKER, " ").encode()
                for p, kind in zip(self.pieces, self.kinds, strict=True)]


def spaced_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of every run of spaces with what follows it up to the next space."""
    space = data == 0x20
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[1:-1] = space[1:] & ~space[:-1]
    cut[offsets] = True
    cuts = np.flatnonzero(cut)
    return cuts[:-1], cuts[1:], np.searchsorted(offsets, cuts[:-1], side="right") - 1


class CheckedEncoder(WordEncoder):
    """Encodes words, or whole texts where the model needs it, by both libraries and logs
    those that differ."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            content = file.read()
        self.model = Model.parse(content)
        self.by_words = self.model.has_separate_words()
        self.original = sentencepiece.SentencePieceProcessor(model_proto=content)
        super().__init__(self.model.tokenizer(), spaced_words)

    def encode_words(self, words: list[str]) -> list[list[int]]:
        found = super().encode_words(words)
        # The original puts a space before each text by itself.
        plain = [w.removeprefix(" ") for w in words] if self.model.prefix else words
        expected = self.original.encode(plain, num_threads=1)
        worth = lambda ids: sum(self.model.scores[i] for i in ids)
        differing = [w for w, a, b in zip(words, found, expected, strict=True) if a != b and w != " " and not (
            self.model.kind == UNIGRAM and math.isclose(worth(a), worth(b), rel_tol=1e-5))]
        if differing:
            LOG.warning("encoded differently, the original's ids are used: %s", differing[:5])
        # Of unigram pieces of equal worth, rounding decides; the original's choice counts, too.
        return [a if a == b or w == " " else b for w, a, b in zip(words, found, expected, strict=True)]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        whole = data.tobytes()
        # The marker itself in a text counts as a space, so words can't be told apart there.
        if self.by_words and MARKER.encode() not in whole:
            return super().encode(data, offsets)
        found = self.encode_words([whole[a:b].decode("utf-8", "replace") for a, b in zip(
            offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)])
        return (np.array([i for x in found for i in x], dtype=np.uint32),
                np.cumsum([0, *map(len, found)]))


@lru_cache(maxsize=1)
def checked_encoder(path: str) -> CheckedEncoder:
    return CheckedEncoder(path)


def encode_and_decode(docs: DataFrame, model: str, text: str = "text", key: str = "doc_id",
                      with_ids: bool = False) -> DataFrame:
    """Encode every whole text, decode the ids again and compare.

    Returns ``key``, ``n_tokens``, ``ids_crc32`` (little-endian 32-bit ids), ``round_trip`` (the
    decoded text equals the input) and, with ``with_ids``, the ``ids``. A null or empty text has
    no tokens. Where the two libraries encode anything differently, the original's ids count and the
    worker logs a warning. ``model`` is the path of a SentencePiece model that every worker can read.
    """
    names = [key, "n_tokens", "ids_crc32", "round_trip", *(["ids"] if with_ids else [])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = checked_encoder(model)
        contents = encoder.model.piece_bytes()
        for batch in batches:
            for first, stop, data, offsets in byte_blocks(batch.column(1)):
                full = (np.diff(offsets) > 0) & encoder.model.prefix
                spaced = np.insert(data, offsets[:-1][full], 0x20)
                moved = offsets + np.concatenate([[0], np.cumsum(full)])
                ids, cuts = encoder.encode(spaced, moved)
                same, sums = [], []
                flat, whole = ids.astype("<u4"), spaced.tobytes()
                for k in range(stop - first):
                    own = flat[cuts[k]:cuts[k + 1]]
                    sums.append(zlib.crc32(own))
                    same.append(b"".join([contents[i] for i in own.tolist()])
                                == whole[moved[k]:moved[k + 1]])
                columns = [batch.column(0)[first:stop], pa.array(np.diff(cuts)),
                           pa.array(sums, pa.int64()), pa.array(same, pa.bool_())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)),
                                                            pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"`{key}` bigint, n_tokens bigint, ids_crc32 bigint, round_trip boolean" \
        + ", ids array<int>" * with_ids
    return docs.select(F.col(key).cast("bigint"), F.col(text).cast("string")).mapInArrow(run, schema)
