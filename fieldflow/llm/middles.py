"""Fill-in-the-middle training texts: a middle part is moved to the end and can be moved back.

A text is cut in two places into prefix, middle and suffix. Each part gets a sentinel in front,
and the parts change places within one byte buffer: two neighbouring segments are exchanged by
reversing each of them and then both together. The same rotation the other way round restores
the text exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fieldflow.llm.texts import byte_blocks

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"


def exchange(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Let the bytes from ``cut`` to ``end`` change places with those from ``start`` to ``cut``."""
    for a, b in ((start, cut), (cut, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def move_middle(text: bytes, first: int, second: int, suffix_first: bool) -> bytes:
    """The text cut at bytes ``first`` and ``second``, with its middle moved to the end.

    The result is ``<P>prefix<S>suffix<M>middle``, or ``<S>suffix<P>prefix<M>middle`` with
    ``suffix_first``.
    """
    buffer = bytearray(text)
    buffer[second:second] = SUFFIX
    buffer[first:first] = MIDDLE
    buffer[0:0] = PREFIX
    suffix = len(PREFIX) + len(MIDDLE) + second
    exchange(buffer, 0 if suffix_first else len(PREFIX) + first, suffix, len(buffer))
    return bytes(buffer)


def restore_middle(output: bytes) -> bytes:
    """The text that :func:`move_middle` was given, which must not hold a sentinel itself."""
    buffer = bytearray(output)
    prefix, suffix, middle = (output.index(mark) for mark in (PREFIX, SUFFIX, MIDDLE))
    # Exchange the suffix with what came after it in the text.
    exchange(buffer, suffix, prefix if suffix < prefix else middle, len(buffer))
    if suffix < prefix:
        middle, suffix = middle - prefix, len(buffer) - prefix
    else:
        middle, suffix = suffix, suffix + len(buffer) - middle
    for at in (suffix, middle, 0):
        del buffer[at:at + len(PREFIX)]
    return bytes(buffer)


def fill_in_middle(docs: DataFrame, percent: int = 90, suffix_first_percent: int = 20, seed: int = 1,
                   text: str = "text", key: str = "doc_id") -> DataFrame:
    """Turn about ``percent`` of all texts into fill-in-the-middle texts.

    Cuts fall between units: runs of A-Z and a-z, and single other characters. They, the choice
    of texts and that of the ``suffix_first_percent`` with the suffix in front follow from a
    SHA-256 of ``seed`` and the key, so a run can be repeated.

    Returns ``key``, ``n`` (units), ``form`` (``plain``, ``psm`` or ``spm``), ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``output``. An empty or null text stays plain and gives an
    empty output, and so does a text that holds a sentinel. Equal keys are treated alike.
    """
    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, data, offsets in byte_blocks(batch.column(1)):
                letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
                begins = (data & 0xC0) != 0x80
                chars = np.concatenate([[0], np.cumsum(begins)])
                begins[1:] &= ~(letter[1:] & letter[:-1])
                begins[offsets[:-1][np.diff(offsets) > 0]] = True
                units = np.append(np.flatnonzero(begins), len(data))
                from_unit = np.searchsorted(units, offsets)
                rows = []
                for k, name in enumerate(batch.column(0)[first:stop].to_pylist()):
                    lo, hi = int(offsets[k]), int(offsets[k + 1])
                    n = int(from_unit[k + 1] - from_unit[k])
                    whole = data[lo:hi].tobytes()
                    digest = hashlib.sha256(f"{seed}:{name}".encode()).digest()
                    h = [int.from_bytes(digest[4 * j:4 * j + 4]) for j in range(4)]
                    if not whole or h[2] % 100 >= percent or any(
                            mark in whole for mark in (PREFIX, SUFFIX, MIDDLE)):
                        rows.append((n, "plain", None, None, whole))
                        continue
                    a, b = (int(units[from_unit[k] + cut]) for cut in sorted(
                        (h[0] % (n + 1), h[1] % (n + 1))))
                    suffix_first = h[3] % 100 < suffix_first_percent
                    rows.append((n, "spm" if suffix_first else "psm", int(chars[a] - chars[lo]),
                                 int(chars[b] - chars[a]), move_middle(whole, a - lo, b - lo, suffix_first)))
                n, form, before, between, output = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[first:stop], pa.array(n, pa.int64()), pa.array(form, pa.string()),
                    pa.array(before, pa.int64()), pa.array(between, pa.int64()),
                    pa.array(output, pa.binary()).cast(pa.string())],
                    [key, "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col(key).cast("bigint"), F.col(text).cast("string")).mapInArrow(
        transform, f"`{key}` bigint, n bigint, form string, prefix_chars bigint, "
                   "middle_chars bigint, output string")


def restore_texts(transformed: DataFrame, name: str = "restored") -> DataFrame:
    """Add the text that each ``output`` was made from, told by it and its ``form`` alone.

    A null output gives null.
    """
    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            form, output = (batch.column(batch.schema.get_field_index(c)) for c in ("form", "output"))
            texts = [whole if kind == "plain" or whole is None else restore_middle(whole) for kind, whole in
                     zip(form.to_pylist(), output.cast(pa.binary()).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.binary()).cast(pa.string())],
                [*batch.schema.names, name])

    kept = transformed.drop(name)
    return kept.mapInArrow(restore, StructType([*kept.schema, StructField(name, StringType())]))
