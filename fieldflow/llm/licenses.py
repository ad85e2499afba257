"""Licence statements in documents, found through a positional index of rare words.

Every known statement is a template: a label, its words and the phrases it can't do without.
The index lists, for the words of these phrases that are rarest in the corpus, where they stand
in the template. A document's rare licence words are looked up there; where two or more of them stand as far
apart as in the template, the statement may begin, and its phrases are then looked for. Plain
phrases that alone tell a licence are counted wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldflow.llm.texts import byte_blocks, lower_ascii, run_spans, span_hashes

# Words that tell a licence wherever they stand together.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Common statements of public licences: label, words, phrases that must be there.
TEMPLATES = [
    ("mit", "released under the mit license", ["mit license"]),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
            "software and associated documentation files", ["permission is hereby granted"]),
    ("apache-2.0", "licensed under the apache license version 2 0", ["apache license version 2 0"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are "
            "permitted provided that the following conditions are met",
     ["redistribution and use", "source and binary forms"]),
    ("gpl-3.0", "this work is licensed under the gnu general public license version 3",
     ["gnu general public license version 3"]),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms "
            "of the gnu general public license as published by the free software foundation",
     ["free software", "gnu general public license"]),
    ("lgpl", "licensed under the gnu lesser general public license", ["lesser general public license"]),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
     ["mozilla public license"]),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", ["cc by nc 4 0"]),
    ("cc-by-4.0", "this work is licensed under a creative commons attribution 4 0 international license",
     ["creative commons attribution 4 0"]),
    ("cc0-1.0", "to the extent possible under law the author has waived all copyright and related or "
                "neighboring rights to this work", ["waived all copyright"]),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     ["public domain"]),
]

# Rare words of each required phrase that the index holds.
RARE_WORDS = 2

# Bytes of words: 0-9, A-Z, a-z and all of characters outside ASCII.
WORD_BYTES = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


class Vocabulary:
    """Numbers of the words that templates and phrases are made of."""

    def __init__(self, texts: list[str]):
        self.words = sorted({w for text in texts for w in text.split()})
        flat = np.frombuffer("".join(self.words).encode(), dtype=np.uint8)
        ends = np.cumsum([len(w.encode()) for w in self.words])
        hashes = span_hashes(flat, np.append(0, ends[:-1]), ends)
        self.numbers = np.argsort(hashes)
        self.hashes = hashes[self.numbers]

    def find(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number (-1: not known) and document of every word of a block, in order."""
        data = lower_ascii(data)
        starts, ends, docs = run_spans(WORD_BYTES[data], offsets)
        hashes = span_hashes(data, starts, ends)
        at = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.numbers[at], -1), docs

    def encode(self, text: str) -> np.ndarray:
        return np.searchsorted(self.words, text.split())


def phrase_places(words: np.ndarray, docs: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the words of a phrase stand one after the other in one document."""
    count = len(words) - len(phrase) + 1
    if count <= 0:
        return np.zeros(0, dtype=np.int64)
    found = np.flatnonzero(words[:count] == phrase[0])
    for k in range(1, len(phrase)):
        found = found[words[found + k] == phrase[k]]
    return found[docs[found] == docs[found + len(phrase) - 1]]


@dataclass
class Template:
    label: str
    words: np.ndarray
    required: list[np.ndarray]
    rare: np.ndarray

    def find(self, words: np.ndarray, docs: np.ndarray) -> Iterator[tuple[int, float]]:
        """Documents that hold the statement, each with the share of words that are in place."""
        at = np.flatnonzero(np.isin(words, self.rare))
        # Every pair of an occurrence and a place of the word in the template gives a start.
        here, place = np.nonzero(words[at, None] == np.where(np.isin(self.words, self.rare), self.words, -2))
        if not len(here):
            return
        keys = np.stack([docs[at[here]], at[here] - place, words[at[here]]], axis=1)
        keys = np.unique(keys, axis=0)
        starts, agreeing = np.unique(keys[:, :2], axis=0, return_counts=True)
        starts = starts[agreeing >= min(2, len(self.rare))]
        if not len(starts):
            return
        phrases = [phrase_places(words, docs, p) for p in self.required]
        size = len(self.words)
        for doc, start in starts.tolist():
            # Words may have been put in or left out between the rare word and the phrase.
            lo, hi = start - size // 2, start + size + size // 2
            near = [p[np.searchsorted(p, lo):np.searchsorted(p, hi)] for p in phrases]
            if all((docs[p] == doc).any() for p in near):
                places = np.arange(max(start, 0), min(start + size, len(words)))
                same = (words[places] == self.words[places - start]) & (docs[places] == doc)
                yield doc, float(same.sum()) / size


def document_counts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> np.ndarray:
    """Number of documents that each word of the vocabulary occurs in."""
    size = len(vocabulary.words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for _, _, data, offsets in byte_blocks(batch.column(0)):
                words, rows = vocabulary.find(data, offsets)
                seen = np.unique((rows * size + words)[words >= 0])
                total += np.bincount(seen % size, minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["word", "n"])

    rows = docs.select(F.col(text).cast("string")).mapInArrow(count, "word bigint, n bigint") \
        .groupBy("word").agg(F.sum("n").alias("n")).collect()  # a row per word of the vocabulary
    total = np.zeros(size, dtype=np.int64)
    total[[r.word for r in rows]] = [r.n for r in rows]
    return total


def scan(docs: DataFrame, phrases: dict[str, str] | None = None,
         templates: list[tuple[str, str, list[str]]] | None = None,
         text: str = "text", key: str = "doc_id") -> DataFrame:
    """Licences that every document names.

    Words are runs of 0-9, A-Z (lower-cased), a-z and characters outside ASCII. Returns ``key``,
    ``n_words``, ``n_base`` (places where a phrase of ``phrases`` stands), ``first_word`` and
    ``last_word`` (the first and last of these places, in words from 0; null without any),
    ``base_labels`` (labels of these phrases), ``labels`` (with those of the ``templates`` found;
    both sorted, distinct and joined by commas) and ``score``: 1 with a phrase, else the greatest
    share of a found template's words that are in place, 0 without one. A null or empty text has
    no words and no labels.
    """
    phrases = PHRASES if phrases is None else phrases
    templates = TEMPLATES if templates is None else templates
    vocabulary = Vocabulary([*phrases, *(t[1] for t in templates), *(p for t in templates for p in t[2])])
    common = document_counts(docs, vocabulary, text)
    base = [(vocabulary.encode(p), label) for p, label in phrases.items()]
    index = []
    for label, words, required in templates:
        phrases_needed = [vocabulary.encode(p) for p in required]
        rare = [p[np.argsort(common[p], kind="stable")][:RARE_WORDS] for p in phrases_needed]
        index.append(Template(label, vocabulary.encode(words), phrases_needed, np.unique(rare)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, data, offsets in byte_blocks(batch.column(1)):
                size = stop - first
                words, rows = vocabulary.find(data, offsets)
                n_words = np.bincount(rows, minlength=size)
                begins = np.cumsum(n_words) - n_words
                plain = [set() for _ in range(size)]
                places = []
                for phrase, label in base:
                    places.append(phrase_places(words, rows, phrase))
                    for doc in np.unique(rows[places[-1]]).tolist():
                        plain[doc].add(label)
                place = np.sort(np.concatenate([*places, np.zeros(0, dtype=np.int64)]))
                n_base = np.bincount(rows[place], minlength=size)
                ends = np.cumsum(n_base)
                none = n_base == 0
                place = np.append(place, 0)
                labels, score = [set(s) for s in plain], np.where(none, 0.0, 1.0)
                for template in index:
                    for doc, share in template.find(words, rows):
                        labels[doc].add(template.label)
                        score[doc] = max(score[doc], share)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[first:stop], pa.array(n_words), pa.array(n_base),
                    pa.array(place[ends - n_base] - begins, mask=none),
                    pa.array(place[ends - 1] - begins, mask=none),
                    pa.array([",".join(sorted(s)) for s in plain]),
                    pa.array([",".join(sorted(s)) for s in labels]), pa.array(score)],
                    [key, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.select(F.col(key).cast("bigint"), F.col(text).cast("string")).mapInArrow(
        find, f"`{key}` bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
              "base_labels string, labels string, score double")
