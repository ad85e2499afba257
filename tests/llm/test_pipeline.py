"""The corpus pipeline on small rows made up for the tests."""

import os

import pytest

import corpus_pipeline
from fieldflow.llm import packing

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ENGLISH = "the quick fox and the dog walk with that old man through the town "
GERMAN = "der schnelle Fuchs und die Katze gehen nicht mit dem alten Mann durch die Stadt "


def frame(spark, rows):
    return spark.createDataFrame([(i, text, lang, "made up", len(text)) for i, text, lang in rows], SCHEMA)


def numbered(start, words=80):
    return " ".join(f"word{k}" for k in range(start, start + words))


def test_sequences_hold_the_token_ids(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    texts = {1: "A short text.", 2: numbered(0, 3000)}
    rows = corpus_pipeline.pack_sequences(spark, frame(spark, [(i, t, "en") for i, t in texts.items()]), "").collect()
    tokenizer = packing.Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    for i, text in texts.items():
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert sum((r.ids for r in own), []) == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_ids_go_with_their_pieces(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_PIECES", 20)
    pieces = spark.createDataFrame([(None, 10, [i] * 10) for i in range(100)], "doc_id bigint, length bigint, ids array<int>")
    rows = packing.pack(pieces, 20).collect()
    assert sorted(r.ids for r in rows) == [[i] * 10 for i in range(100)]
    assert len({(r.sequence_id, r.offset) for r in rows}) == 100


def test_documents_without_any_language_label_stay(spark):
    docs = frame(spark, [(1, ENGLISH, None), (2, GERMAN, None), (3, "12 %", None)])
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [1, 2, 3]


def test_only_texts_in_learned_languages_stay(spark):
    learned = [(i, text[i % 9:] * 2, lang) for i, (text, lang) in enumerate([(ENGLISH, "en"), (GERMAN, "de")] * 10)]
    asked = [(100, "that dog and the man", None), (101, "DIE KATZE UND DER MANN", None), (102, "the town", None),
             (103, "Все люди рождаются свободными и равными в своем достоинстве и правах. " * 5, None),
             (104, "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. " * 5, None),
             (105, "12 %", None)]
    found = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, frame(spark, learned + asked), "").collect()}
    assert found == {i: lang for i, _, lang in learned} | {100: "en", 101: "de", 102: "en"}


def test_repeated_rows_and_rows_without_id_stay_once(spark):
    first, second, third, fourth = (numbered(k) for k in (0, 1000, 2000, 3000))
    docs = frame(spark, [(1, first, "en"), (1, first, "en"), (1, first, "en"), (2, second, "en"), (None, third, "en"),
                         (None, third, "en"), (None, second, "en"), (3, first, "en"), (2, fourth, "en")])
    kept = corpus_pipeline.materialize(corpus_pipeline.keep_one_of_similar(spark, docs, ""))
    rows = kept.collect()
    assert sorted(r.text for r in rows) == sorted([first, second, third, fourth])
    assert len({r.doc_id for r in rows}) == 4 and {1, 2} <= {r.doc_id for r in rows}
    left = corpus_pipeline.cut_repeated_passages(spark, kept, "").collect()
    assert sorted(r.text for r in left) == sorted(r.text for r in rows)


def test_documents_stay_where_all_labels_are_equal(spark, scratch):
    docs = frame(spark, [(k, numbered(k), "en") for k in range(20)])
    spark.createDataFrame([(k, 0) for k in range(20)], "doc_id bigint, quality int") \
        .write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.keep_good_quality(spark, docs, scratch).count() == 20
