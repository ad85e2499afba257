"""Licence scans, spelling variants and moved middles against brute-force versions.

All texts are made up for the tests.
"""

import hashlib
import itertools
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fieldflow.llm import licenses, middles, packing, jaccard, rules, spelling
from tests.llm.test_corpus import SCHEMA, TEXTS, empty

RNG = np.random.default_rng(7)
NOTICES = [
    "Licensed under the Apache License, Version 2.0.", "x " * 50 + "Released under the MIT License.",
    "all rights", "reserved", "All rights reserved. CC-BY, cc by! General Public License",
    "This work is licensed under the GNU General Public License, version 3." + " the" * 400,
    "licensed under a license that MIT people wrote for the release", "Licensed under CC BY-NC 4.0.",
    "allé rights reserved", "version 2.0 of the apache handbook",
    "Permission is hereby kindly granted, free of charge, to any person. Permission is hereby granted, "
    "free of charge, to any human person obtaining a copy of this software"]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "clash", "clash", "clash", 1) for i, t in enumerate(texts)], SCHEMA)


def test_license_scan(spark):
    texts = TEXTS + NOTICES
    found = {r.doc_id: r for r in licenses.scan(frame(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        r = found[i]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == (
            (min(places)[0], max(places)[0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)
    labels = [found[len(TEXTS) + k].labels for k in range(len(NOTICES))]
    assert labels == ["apache-2.0", "mit", "", "", "cc-by,gpl,reserved", "gpl,gpl-3.0", "",
                      "cc-by,cc-by-nc-4.0", "", "", "mit"]
    assert licenses.scan(empty(spark)).count() == 0


def edits(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:k] + b[k + 1:] == a for k in range(len(b)))


@pytest.mark.parametrize("cells", [1 << 22, 50])
def test_spelling_variants(spark, monkeypatch, cells):
    monkeypatch.setattr(spelling, "CELLS", cells)
    letters = list("aabbcçÿÉ")
    words = ["".join(RNG.choice(letters, RNG.integers(4, 8))) for _ in range(300)]
    words += words[:100] * 4
    words += ["colour"] * 9 + ["color"] * 40 + ["colours"] * 4 + ["collour"] * 3 + ["a" * 5000] * 3 + ["a" * 4999] * 7
    texts = [" ".join(RNG.choice(words, 400)) + sep for sep in ("", "×", " 12", "\n")] * 2 + [
        None, "", "colour,color;Color COLOR color_color collour collour collour", "日本語のテキスト", " ".join(words)]
    counts = Counter(w for t in texts for w in re.findall(
        "[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if len(w) >= 5)
    counts = {w: n for w, n in counts.items() if n >= 3}
    near = {w: [] for w in counts}
    for a, b in itertools.combinations(counts, 2):
        if edits(a, b):
            near[a].append(b)
            near[b].append(a)
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None
    expected = set()
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        expected.add((word, form, root, counts[word], len(near[word]), counts.get(form)))
    assert sum(f is not None for f in forms.values()) > 10
    found = spelling.spelling_variants(frame(spark, texts)).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert spelling.spelling_variants(empty(spark)).count() == 0


def test_fill_in_middle(spark):
    texts = TEXTS + ["a<P>b", "<S", "P><", "é", "añb!" * 9] + [f"word{k}, <{k}> Éa\n" * 7 for k in range(60)]
    moved = middles.fill_in_middle(frame(spark, texts))
    found = {r.doc_id: r for r in middles.restore_texts(moved).collect()}
    forms = Counter()
    for i, text in enumerate(texts):
        text = text or ""
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        h = [int(hashlib.sha256(f"1:{i}".encode()).hexdigest()[8 * k:8 * k + 8], 16) for k in range(4)]
        a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            expected = (len(units), "plain", None, None, text)
        elif h[3] % 100 < 20:
            expected = (len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            expected = (len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert tuple(found[i])[1:] == (*expected, text)
        forms[expected[1]] += 1
    assert len(forms) == 3
    assert middles.restore_texts(middles.fill_in_middle(empty(spark))).count() == 0


def test_characters_of_code_zero_are_part_of_a_word(spark):
    """Bytes of value 0 must not make two words alike."""
    docs = frame(spark, ["a", "b\0", "\0", "-"])
    assert len({r.component_id for r in jaccard.similar_components(docs).collect()}) == 4
    data = np.frombuffer(b".\0-a\0b", dtype=np.uint8)
    starts, ends = np.array([0, 2, 3, 4, 5]), np.array([2, 3, 4, 6, 6])
    assert len(set(packing.span_hashes(data, starts, ends).tolist())) == 5


def test_common_words_are_exact(spark, monkeypatch):
    """Words counted in groups change nothing, whether or not a group comes up to the common words."""
    # Rare words by number, common ones that tie, repeated texts, and texts or languages missing.
    texts = [(lang, " ".join([f"{lang}{i % k}" for k in range(1, 12)] + [f"rare{i * 31 + j}" for j in range(20)]))
             for lang in ("x", "y") for i in range(120)]
    texts += [*texts[:30], ("x", None), ("y", ""), (None, "x0 nothing"), (None, None), ("z", "once  twice\tonce")]
    counts = defaultdict(Counter)
    for lang, text in texts:
        if lang is not None:
            counts[lang].update(set((text or "").split()))
    expected = sorted({w for c in counts.values() for w in sorted(c, key=lambda w: (-c[w], w))[:6]})
    docs = spark.createDataFrame(texts, "lang string, text string")
    asked, words = [], rules._words
    monkeypatch.setattr(rules, "_words", lambda some: asked.append(some) or words(some))
    for share, counted_again in ((1.0, set()), (0.0, {"x", "y", "z"})):
        monkeypatch.setattr(rules, "LIKELY_SHARE", share)
        assert rules.common_words(docs) == expected
        assert {row.lang for row in asked[-1].select("lang").distinct().collect()} == counted_again
