"""Corpus operators against brute-force versions on small rows made up for the tests."""

import itertools
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldflow.llm import (jaccard, language_id, nearest, packing, quality, quotations, repeats,
                           revisits, rules, sentencepieces, suffixes)

RNG = np.random.default_rng(5)
VOCABULARY = ["the", "of", "and", "river", "stone", "Éclair", "42", "it's", "walks,", "slowly."]


def prose(words: int) -> str:
    return " ".join(RNG.choice(VOCABULARY) + str(RNG.integers(0, 30)) for _ in range(words))


LONG = prose(120)
TEXTS = [None, "", "   ", "one", "one two three", LONG, LONG, LONG.upper(), LONG + " and one more word",
         "intro " + LONG[50:500] + " outro", "In. " * 200, "a" * 700, prose(80), prose(3000),
         "日本語のテキスト。" * 30, "x\n\ny\nx\n x\n"]
SCHEMA = "doc_id bigint, text string, lang string, score string, kept string, n int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, "clash", "clash", 1) for i, t in enumerate(TEXTS)], SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def test_similar_components(spark, docs):
    sets = [shingles(t) for t in TEXTS]
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_components(docs).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert jaccard.similar_components(empty(spark)).count() == 0


def test_order_of_words_counts():
    texts = ["a b c d e", "b a c d e", "a a c d e", "b b c d e", "a b", "b a", "a a", "a", "a b a b a c b a a b a c b b a b a"]
    found = [s.tolist() for s in jaccard.shingle_sets(pa.array(texts), 5)]
    assert [len(s) for s in found] == [len(shingles(t)) for t in texts]
    assert len({s[0] for s in found[:8]}) == 8


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    whole = {tuple(r) for r in jaccard.similar_components(docs).collect()}
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 150)
    assert {tuple(r) for r in jaccard.similar_components(docs).collect()} == whole


def near_copies(n, seed=0):
    """Copies of one set with some changes each, and a few of another set."""
    rng = np.random.default_rng(seed)
    base = np.arange(1000, dtype=np.uint64)
    sets = []
    for k in range(n):
        own = (base + 5000 * (k % 20 == 3)).copy()
        own[rng.choice(1000, rng.integers(0, 130), replace=False)] = rng.integers(10 ** 6, 10 ** 12, 1)[0] + k
        sets.append(np.unique(own))
    return sets


def test_blocks_find_all_links():
    for seed in range(20):
        sets = near_copies(40, seed)
        rng = np.random.default_rng(seed)
        member = rng.random(40) < 0.6
        member[0] = True
        asks = ~member if seed % 2 else np.ones(40, bool)
        near = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))
        wanted = [(q, m) for q in range(40) for m in range(40) if asks[q] and member[m] and near(sets[q], sets[m])]
        found = jaccard.compare_block(sets, member, asks, np.arange(40), 80)
        assert all(near(sets[a], sets[b]) for a, b in found) and len(found) < 40
        group = {k: {k} for k in range(40)}
        for a, b in found:
            both = group[a] | group[b]
            group.update(dict.fromkeys(both, both))
        assert all(m in group[q] for q, m in wanted)


def test_copies_are_compared_in_proportion(monkeypatch):
    compared = []
    plain = jaccard.TokenMatrix.similar_to
    monkeypatch.setattr(jaccard.TokenMatrix, "similar_to",
                        lambda self, one, percent: compared.append(len(self.members)) or plain(self, one, percent))
    for n in (200, 400):
        sets = [s for s in near_copies(2 * n) if s[0] < 1000 and s[-200] < 1000][:n]
        every = np.ones(len(sets), bool)
        assert len(jaccard.compare_block(sets, every, every, np.arange(len(sets)), 80)) == len(sets) - 1
        assert sum(compared) <= 2 * n
        compared.clear()


@pytest.mark.parametrize("shard_bytes", [2_000_000, 700])
def test_repeated_passages(spark, docs, monkeypatch, shard_bytes):
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard_bytes)
    raw = [(t or "").encode() for t in TEXTS]
    seen = Counter(b[k:k + 200] for b in raw for k in range(len(b) - 199))
    found = {r.doc_id: r for r in repeats.remove_repeats(docs, keep=["doc_id"]).collect()}
    for i, text in enumerate(raw):
        gone = np.zeros(len(text) + 1, dtype=bool)
        for k in range(len(text) - 199):
            if seen[text[k:k + 200]] > 1:
                gone[k:k + 200] = True
        kept = bytes(b for b, g in zip(text, gone, strict=False) if not g)
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        assert (bytes(found[i].kept), found[i].n_removed, found[i].n_spans) == (kept, int(gone.sum()), runs)
    assert repeats.remove_repeats(empty(spark)).count() == 0


def test_suffix_arrays_and_common_prefixes():
    for _ in range(200):
        text = RNG.integers(0, RNG.integers(1, 5) + 1, RNG.integers(1, 50)).astype(np.uint8)
        order = suffixes.suffix_array(text)
        plain = sorted(range(len(text)), key=lambda k: text[k:].tolist())
        assert order.tolist() == plain
        shared = suffixes.permuted_common_prefixes(text, order)
        for a, b in itertools.pairwise(plain):
            same = itertools.takewhile(lambda x: x[0] == x[1], zip(text[a:], text[b:], strict=False))
            assert shared[b] == len(list(same))


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 7)
    vectors = RNG.integers(-50, 50, (300, 12)).tolist() + [[1] * 12] * 15 + [[], None, [5, 5]]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, vector array<bigint>")
    found = nearest.top_scores(frame, frame.where("vec_id % 15 = 0"), 10).collect()
    score = lambda a, b: sum(x * y for x, y in zip(a, b, strict=False))
    rows = [(i, v) for i, v in enumerate(vectors) if v is not None]
    expected = {(q, rank, *pair[::-1][:1], -pair[0]) for q, v in rows if q % 15 == 0 for rank, pair in enumerate(
        sorted((-score(v, w), i) for i, w in rows if i != q)[:10], 1)}
    assert {tuple(r) for r in found} == expected


def test_products_are_exact_for_many_and_few_pairs(monkeypatch):
    """Scores that no float holds stay exact, and no vector is fetched pair by pair if most are needed."""
    for size in (100, 2**29):
        queries, vectors = RNG.integers(-size, size, (9, 12)), RNG.integers(-size, size, (80, 12))
        exact = [[sum(int(x) * int(y) for x, y in zip(a, b, strict=True)) for b in vectors] for a in queries]
        for q, v in (np.nonzero(np.ones((9, 80))), (np.array([3, 8]), np.array([79, 0])), (np.zeros(0, int),) * 2):
            assert nearest._products(queries, vectors, q, v).tolist() == [exact[i][k] for i, k in zip(q, v, strict=True)]
        with monkeypatch.context() as patch:
            patch.setattr(np, "einsum", None)
            least = np.full(9, np.iinfo(np.int64).min // 2)
            rows, ids, scores = nearest.best_pairs(queries, np.arange(9) - 9, vectors, np.arange(80), 5, least)
        best = [(i, k, s) for i, row in enumerate(exact) for s, k in sorted(zip(row, range(80)), key=lambda x: (-x[0], x[1]))[:5]]
        assert list(zip(rows.tolist(), ids.tolist(), scores.tolist(), strict=True)) == best


def test_rules_count_whole_texts(spark, docs):
    found = {r.doc_id: r for r in rules.judge(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\x0b\x0c\r")]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (row.kept and row.base_failed)
    assert rules.judge(empty(spark)).count() == 0


def third_word(seed, wanted):
    """Eight bytes that give a window of three words the hash ``wanted``.

    ``seed`` is the hash of the first two words. xxHash64 can be undone for eight bytes.
    """
    size = 1 << 64
    p1, p2, p3, p4, p5 = (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63,
                          0x27D4EB2F165667C5)
    turned = lambda x, by: (x >> by | x << (64 - by)) % size

    def undone(x, seed):
        x = (x ^ x >> 32) * pow(p3, -1, size) % size
        x = (x ^ x >> 29 ^ x >> 58) * pow(p2, -1, size) % size
        x = ((x ^ x >> 33) - p4) * pow(p1, -1, size) % size
        x = (turned(x, 27) ^ (seed + p5 + 8) % size) * pow(p1, -1, size) % size
        return turned(x, 31) * pow(p2, -1, size) % size

    return undone(undone(wanted % size, seed), 42).to_bytes(8, "little")


def test_windows_with_almost_equal_hashes_are_no_repeats(spark):
    target, seed = spark.sql("select xxhash64(xxhash64('a'), xxhash64('b'), xxhash64('c')),"
                             " xxhash64(xxhash64('d'), xxhash64('e'))").first()
    # Of the hashes that differ from the first window's in low bits only, one belongs to a plain word.
    words = ((low, third_word(seed, target ^ low)) for low in range(1, 1 << 16))
    low, last = next((low, w.decode()) for low, w in words if all(0x21 <= b < 0x7F for b in w))
    text = " ".join(["a b c", *map(str, range(70_000)), "d e", last])
    frame = spark.createDataFrame([(0, text, None, last)], "doc_id bigint, text string, lang string, last string")
    assert frame.selectExpr("xxhash64(xxhash64('d'), xxhash64('e'), xxhash64(last))").first()[0] == target ^ low
    assert rules.word_counts(frame, ["the"]).first().n_repeat_words == 0


def test_language_of_held_out_texts(spark):
    samples = {"en": "the quick fox and the dog walk with that old man through the town ",
               "de": "der schnelle Fuchs und die Katze gehen nicht mit dem alten Mann durch die Stadt "}
    texts = [(i, samples[k][i % 9:] * 2, k) for i, k in enumerate(["en", "de"] * 10)]
    model = language_id.train(spark.createDataFrame(texts, "doc_id bigint, text string, lang string"))
    asked = spark.createDataFrame([(0, "that dog and the man"), (1, "DIE KATZE UND DER MANN"), (2, None), (3, "12 %")],
                                  "doc_id bigint, text string")
    found = [r.lang_pred for r in language_id.identify(asked, model).orderBy("doc_id").collect()]
    assert found == ["en", "de", "und", "und"]
    untrained = language_id.train(empty(spark))
    assert {r.lang_pred for r in language_id.identify(asked, untrained).collect()} == {"und"}


def test_codewords_lie_apart():
    for languages in (2, 4, 7, 20):
        code = language_id.codewords(languages).astype(int)
        apart = (code.shape[1] - code @ code.T) // 2
        assert apart[~np.eye(languages, dtype=bool)].min() >= max(1, code.shape[1] // 4)


def test_quality_on_held_out_texts(spark, docs):
    texts = [(i, prose(60) if i % 2 else "### $$$ " * 30 + prose(5), None, None, None, 1) for i in range(200)]
    frame = spark.createDataFrame(texts, SCHEMA)
    labels = frame.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    trees = quality.train(frame, labels.where("doc_id < 150"))
    scores = {r.doc_id: r.score for r in quality.score(frame, trees).collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 1) for i in range(150, 200))
    assert all(0 <= r.score <= 1 for r in quality.score(docs, trees).collect())
    assert quality.train(empty(spark), labels).score(np.zeros((1, 17)))[0] == 0.5


@pytest.fixture(scope="module")
def tokenizers_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_packed_ids_equal_whole_text_encoding(docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    tokenizer = packing.Tokenizer.from_file(path)
    rows = packing.pack(packing.token_pieces(docs, path, capacity=64, with_ids=True), 64).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert sum((r.ids for r in own), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        at = 0
        for row in group:
            assert row.offset == at
            at += row.length
        assert at <= 64


def test_sentencepiece_parity(docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    original = sentencepieces.sentencepiece.SentencePieceProcessor(model_file=path)
    for row in sentencepieces.encode_and_decode(docs, path, with_ids=True).collect():
        assert row.ids == original.encode(TEXTS[row.doc_id] or "") and row.round_trip


def test_lists_of_rare_words_are_told_in_any_language(spark):
    """The common words come from the texts themselves, so a further language changes no verdict."""
    common = {"en": ["the", "of", "and", "to", "in", "is"], "pl": ["nie", "się", "jest", "na", "to", "że"]}
    rare = lambda: "".join(RNG.choice(list("abdeiklmnoprstuwz"), 7))
    text = lambda words: " ".join(RNG.choice(words) if RNG.random() < 0.5 else rare() for _ in range(200))
    rows = [(k, text(common[lang]), lang) for k, lang in enumerate(["en", "pl"] * 20)]
    rows += [(100, text(common["en"]), None), (101, text(common["pl"]), None),
             (102, " ".join(rare() for _ in range(200)), None), (103, text(common["pl"]).upper(), None),
             (104, "the nie " * 20, None)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert set(rules.common_words(frame)) == {w for words in common.values() for w in words}
    kept = {r.doc_id: r.kept for r in rules.judge(frame).collect()}
    assert kept == {r[0]: r[0] < 102 for r in rows}


def test_revisits(spark):
    full, headers = "map<string,string>", lambda tag, kind: {"ETag": tag, "Content-Type": kind}
    rows = [(1, "http://WWW.a.org:80/x#top", 10, 200, headers('"1"', "html"), "d1"),
            (2, "https://a.org/x?utm_source=m", 20, 304, headers('W/"1"', "none"), None),
            (3, "a.org/x", 30, 200, headers('"2"', "html"), "d2"), (4, "a.org/x", 40, 304, headers('"1"', "none"), None),
            (5, "a.org/y", 40, 304, None, None), (6, None, 40, 304, None, None), (7, "a.org/x", 50, 304, None, None)]
    frame = spark.createDataFrame(rows + rows[:2] * 2, f"record_id bigint, url string, at long, status int, headers {full}, payload_digest string") \
        .withColumn("captured_at", F.timestamp_seconds("at"))
    resolved = revisits.resolve_revisits(frame, bucket_seconds=15).collect()
    found = {r.record_id: r for r in resolved}
    assert len(found) == len(resolved)
    assert revisits.resolve_revisits(frame.limit(0)).count() == 0
    assert {k: (r.outcome, r.original_id) for k, r in found.items()} == {
        2: ("resolved", 1), 4: ("changed", None), 5: ("no_original", None), 6: ("no_original", None), 7: ("unchecked", None)}
    assert found[2].headers == {"etag": 'W/"1"', "content-type": "html"} and found[2].payload_digest == "d1"


def test_quotations(spark):
    # An invented exchange of messages.
    rows = [(1, 0, "a", "First thing\nSecond thing"), (1, 1, "b", "> first  THING\nI agree"),
            (1, 2, "a", "> > First thing\n> I agree\nGood"), (1, 3, "c", "> never said\nWhat?"), (1, None, "c", None)]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {r.turn: (r.reply_to, r.n_quoted, r.n_linked, r.text) for r in quotations.link_quotations(frame).collect()}
    assert found == {0: (None, 0, 0, "First thing\nSecond thing"), 1: (0, 1, 1, "I agree"), 2: (1, 2, 2, "Good"),
                     3: (None, 1, 0, "What?"), None: (None, 0, 0, None)}
