"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage before it kept.
``docs`` has the columns of the table ``documents``; all stages but the last return them, too.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldflow.llm import jaccard, language_id, packing, quality, repeats
from fieldflow.session import materialize
from fieldflow.sources.tables import read_table

# Least probability of good quality with which a document stays.
LEAST_QUALITY = 0.3
# Least likeness to the nearest learned language with which a document stays. Texts in a learned
# language, of 10 characters or more, lie above it; most of those in another one lie below.
LEAST_LIKENESS = 0.25
# Ids made for documents that come without one start here, far above those in use.
FIRST_MADE_ID = 1 << 62


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the table ``labels``.

    Where it learns nothing, as without labels or with a single one, all documents stay.
    """
    trees = quality.train(docs, read_table(spark, data_dir, "labels"))
    if not len(trees.feature):
        return docs
    scored = quality.score(docs, trees, keep=docs.columns)
    return scored.where(F.col("score") >= LEAST_QUALITY).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no learned language, and set ``lang`` to the language found in the text.

    Texts without a letter are in no language. The languages are learned from the documents
    that have ``lang``; without any, nothing can be told apart and all documents stay as they are.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs
    found = language_id.identify(docs, model, keep=docs.columns, foreign_below=LEAST_LIKENESS)
    return found.where(F.col("lang_pred") != language_id.UNKNOWN) \
        .withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def with_own_ids(docs: DataFrame) -> DataFrame:
    """Reduce repeated rows to one and give every document a ``doc_id`` of its own.

    Rows repeat each other if id and text are equal. Documents without an id get one made for
    this run, and so do all but one of different texts that share an id.
    """
    ids = docs.groupBy("doc_id").count().where("doc_id is null or count > 1").select("doc_id")
    ids = materialize(ids)
    if ids.isEmpty():
        return docs
    shared = docs.join(ids, "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))
    rows = materialize(shared.dropDuplicates(["doc_id", "text"])
                       .withColumn("_row", F.monotonically_increasing_id()))
    owners = rows.where("doc_id is not null").groupBy("doc_id") \
        .agg(F.min(F.struct(F.xxhash64("text"), "_row")).alias("first")) \
        .select("first._row", F.lit(True).alias("_owner"))
    own = F.when(F.col("_owner"), F.col("doc_id")).otherwise(F.col("_row") + FIRST_MADE_ID)
    renamed = rows.join(owners, "_row", "left").withColumn("doc_id", own).select(*docs.columns)
    return docs.where("doc_id is not null").join(ids, "doc_id", "left_anti").unionByName(renamed)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document, by id, of every group of near copies.

    Repeated rows count as one document; documents without an id get one and come last.
    """
    docs = with_own_ids(docs)
    groups = jaccard.similar_components(docs)
    first = groups.where(F.col("component_id") == F.col("doc_id")).select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur more than once out of the texts.

    A character that a cut splits goes as a whole. Documents left without a word are dropped.
    """
    cut = repeats.remove_repeats(docs, keep=[c for c in docs.columns if c != "text"],
                                 whole_characters=True)
    return cut.withColumn("text", F.col("kept").cast("string")).where(F.col("text").rlike(r"\S")) \
        .withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts and pack them, with their token ids, into sequences of 2,048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(docs, tokenizer, with_ids=True))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("similar", keep_one_of_similar),
    ("repeats", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each on the written result of the last."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
