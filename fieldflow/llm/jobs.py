"""Ready-made corpus jobs ``f(spark, data_dir)`` over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldflow.llm import (jaccard, language_id, licenses, middles, nearest, packing, quality,
                           repeats, rules, sentencepieces)
from fieldflow.sources.tables import read_table


def fold(key: str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, by the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the third that was not learned from.
    """
    docs = read_table(spark, data_dir, "documents")
    model = language_id.train(docs.where(fold("doc_id", 3) != 1))
    found = language_id.identify(docs, model, keep=["doc_id"])
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"),
                        "lang_pred", "score", "ambiguous")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels.

    ``held_out`` marks the fifth that was not learned from.
    """
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    trees = quality.train(docs, labels.where(fold("doc_id", 5) != 0))
    found = quality.score(docs, trees, keep=["doc_id"])
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document under links of 80 % shared five-word shingles."""
    return jaccard.similar_components(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 200 bytes found twice are cut out."""
    cut = repeats.remove_repeats(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))


def training_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None
                       ) -> DataFrame:
    """All documents as token pieces, packed into sequences of 2,048.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, data_dir, "documents")
    return packing.pack(packing.token_pieces(docs, tokenizer))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 best matches of every hundredth embedding among all others.

    Components are turned into whole numbers, 1,024 to one, so that scores are exact. Vectors
    that are null or hold a null or a number that isn't finite take no part.
    """
    rows = read_table(spark, data_dir, "embeddings")
    parts = F.col("embedding").cast("array<double>")
    sound = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(parts.isNotNull() & sound).select(
        "vec_id", F.transform(parts, lambda x: F.floor(x * 1024)).alias("vector"))
    return nearest.top_scores(rows, rows.where("vec_id % 100 = 0"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    return rules.judge(read_table(spark, data_dir, "documents"))


def sentencepiece_tokens(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """SentencePiece tokens of every document, decoded again and compared.

    ``model`` defaults to ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR`` names.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepieces.encode_and_decode(read_table(spark, data_dir, "documents"), model,
                                            with_ids=True)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements of every document and the licences they name."""
    return licenses.scan(read_table(spark, data_dir, "documents"))


def middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its middle moved to the end, as digests of that text and of the text
    restored from it."""
    moved = middles.fill_in_middle(read_table(spark, data_dir, "documents"))
    return middles.restore_texts(moved).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
