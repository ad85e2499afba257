"""Quality rules from simple counts and from the distance to what a language looks like.

A text's shares of character classes and of common words, learned from the texts that name their
language, are compared with those of each language by Jensen-Shannon distance. Texts in
capitals, lists of rare words or strewn symbols lie far from every language. All of it is
DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldflow.operators.small import collect_small
from fieldflow.session import materialize

WORD_BREAK = r"[\x20\x09-\x0D]+"

# Common words that each language adds to the histograms.
WORDS_PER_LANGUAGE = 6
# The share of the texts that tells which words are likely to be common, and how many such words of
# each language are counted one by one. All others are counted in so many groups.
LIKELY_SHARE = 1 / 64
LIKELY_WORDS = 200
WORD_GROUPS = 16_384


def common_words(docs: DataFrame, text: str = "text", lang: str = "lang",
                 per_language: int = WORDS_PER_LANGUAGE, max_languages: int = 1000) -> list[str]:
    """The words found in most texts of each language that ``docs`` names, sorted.

    Most words are rare, and counting each of them takes a large shuffle. So only likely words are
    counted one by one and all others in groups. A word is in no more texts than its group, so the
    most frequent words are known for certain where no group comes up to them. Only languages where
    one does have all their words counted.
    """
    docs = docs.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).cast("string").alias("text"))
    likely = _most_frequent(_words(docs.sample(LIKELY_SHARE, seed=0)).groupBy("lang", "word").count(),
                            max(LIKELY_WORDS, per_language)) \
        .select("lang", "word", F.lit(True).alias("likely")).limit(LIKELY_WORDS * max_languages)
    group = F.when(F.col("likely").isNull(), F.pmod(F.xxhash64("word"), F.lit(WORD_GROUPS)))
    counts = _words(docs).join(F.broadcast(likely), ["lang", "word"], "left") \
        .select("lang", F.when(F.col("likely"), F.col("word")).alias("word"), group.alias("group")) \
        .groupBy("lang", "word", "group").count()
    first = materialize(_most_frequent(counts, per_language).select("lang", "word"))
    unsure = first.where(F.col("word").isNull()).select("lang").distinct()
    counted = _words(docs.join(unsure, "lang", "left_semi")).groupBy("lang", "word").count()
    best = first.join(unsure, "lang", "left_anti").select("word") \
        .unionByName(_most_frequent(counted, per_language).select("word")).distinct()
    return sorted(row.word for row in collect_small(best, per_language * max_languages, "common words"))


def _words(docs: DataFrame) -> DataFrame:
    """One row for each different word of a text."""
    words = F.array_distinct(F.array_remove(F.split("text", WORD_BREAK), ""))
    return docs.select("lang", F.explode(words).alias("word"))


def _most_frequent(counts: DataFrame, n: int) -> DataFrame:
    """The ``n`` rows of each language with the greatest ``count``; in a tie, those without word come
    first, then the smaller word."""
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), F.asc_nulls_first("word")))
    return counts.withColumn("place", place).where(F.col("place") <= n)


def word_counts(docs: DataFrame, common: list[str], text: str = "text", key: str = "doc_id",
                lang: str = "lang") -> DataFrame:
    """Counts over each whole text; a null text has no words.

    ``n_words``, ``word_chars``, ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a
    word that equal an earlier one), ``n_repeat_words`` (words in three-word windows found at
    least twice), ``classes`` (lower case, upper case, digits, symbols, other) and ``common``
    (each word of the list of that name, then all other words).
    """
    rows = docs.select(F.col(key), F.col(lang).alias("lang"),
                       F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.select(key, "lang", lines.alias("lines"),
                       F.array_remove(F.split("text", WORD_BREAK), "").alias("words"))
    # Words go on as hashes: plain numbers are counted, sorted and compared far faster.
    rows = rows.select(
        key, "lang", F.size("words").alias("n"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.array_join("words", "").alias("letters"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    known = [F.xxhash64(F.lit(w)) for w in common]
    # Windows of three words by hash and place, so that one sort brings equal windows together.
    rows = rows.withColumn("hits", F.filter("hashes", lambda h: h.isin(known)))
    rows = rows.withColumn("sorted", F.expr(
        "sort_array(transform(slice(hashes, 1, greatest(n - 2, 0)), (h, i) -> named_struct("
        "'hash', xxhash64(h, get(hashes, i + 1), get(hashes, i + 2)), 'at', i)))")).drop("hashes")
    rows = rows.withColumn("twice", F.expr(
        "sort_array(transform(filter(sorted, (t, i) -> t.hash = get(sorted, i + 1).hash"
        " or t.hash = get(sorted, i - 1).hash), t -> t.at))")) \
        .drop("sorted")
    covered = F.expr("aggregate(zip_with(twice, slice(twice, 2, greatest(size(twice), 1)),"
                     " (a, b) -> least(3L, coalesce(b - a, 3L))), 0L, (sum, x) -> sum + x)")
    without = lambda column, kind: F.regexp_replace(column, kind, "")
    rows = rows.withColumn("n_repeat_words", covered).drop("twice") \
        .withColumn("rest", without("letters", r"\p{Ll}+")) \
        .withColumn("word_chars", F.length("letters")).drop("letters")
    rest = F.length("rest")
    symbols, upper, digits = (rest - F.length(without("rest", kind))
                              for kind in (r"[#*$%&|<>]+", r"\p{Lu}+", r"\p{Nd}+"))
    rows = rows.select("*", symbols.alias("n_symbols"), upper.alias("upper"), digits.alias("digits"))
    found = [F.size("hits") - F.size(F.array_remove("hits", h)) for h in known]
    return rows.select(
        key, "lang", F.col("n").cast("bigint").alias("n_words"),
        *[F.col(c).cast("bigint") for c in ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        F.array(F.col("word_chars") - rest, F.col("upper"), F.col("digits"), F.col("n_symbols"),
                rest - F.col("upper") - F.col("digits") - F.col("n_symbols")).alias("classes"),
        F.array(*found, F.col("n") - F.size("hits")).alias("common"))


def shares(counts: Column, parts: int) -> Column:
    """Counts as shares of their sum; without any count, equal shares."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.transform(counts, lambda c: F.when(total > 0, c / total).otherwise(1 / parts))


def jensen_shannon(p: Column, q: Column, excess: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two arrays of shares, less the ``excess`` divergence
    that ``p`` is expected to show by chance."""
    half = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: half(a, b) + half(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2 - excess,
                             F.lit(0.0)))


def chance_divergence(counts: Column) -> Column:
    """Divergence a sample of this size shows against the shares it is drawn from: in bits,
    about (kinds seen - 1) / (8 ln 2 size)."""
    seen = F.size(F.filter(counts, lambda c: c > 0))
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.greatest((seen - 1) / (8 * math.log(2) * F.greatest(total, F.lit(1.0))), F.lit(0.0))


def judge(docs: DataFrame, text: str = "text", key: str = "doc_id", lang: str = "lang",
          min_words: int = 50, max_repeat_percent: int = 50, max_class_distance: float = 0.2,
          max_word_distance: float = 0.4, max_languages: int = 1000) -> DataFrame:
    """Counts of every text, ``base_failed`` and ``kept``.

    A text fails the base rules with under ``min_words`` words or if over
    ``max_repeat_percent`` % of them lie in repeated windows. Others are kept if both
    histograms lie within the given distances of the nearest language. The references are the
    typical shares over all texts of a language that pass the base rules; a text without language has no
    part in them but is judged alike. With no reference at all, only the base rules count.
    """
    common = common_words(docs, text, lang, max_languages=max_languages)
    rows = word_counts(docs, common, text, key, lang)
    failed = (F.col("n_words") < min_words) \
        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    rows = materialize(rows.withColumn("base_failed", failed))
    kinds, words = 5, len(common) + 1
    rows = rows.select("*", chance_divergence(F.col("classes")).alias("class_excess"),
                       chance_divergence(F.col("common")).alias("word_excess")) \
        .withColumn("classes", shares(F.col("classes"), kinds)) \
        .withColumn("common", shares(F.col("common"), words))
    # Medians, so that odd texts don't bend the classes; means for the mostly absent words.
    typical = rows.where("not base_failed and lang is not null").groupBy("lang").agg(
        *[F.percentile_approx(F.col("classes")[k], 0.5, 1000).alias(f"c{k}") for k in range(kinds)],
        *[F.avg(F.col("common")[k]).alias(f"w{k}") for k in range(words)])
    references = collect_small(typical, max_languages, "languages")
    listed = lambda row, letter, count: F.array(*[
        F.lit(row[f"{letter}{k}"] / max(sum(row[f"{letter}{j}"] for j in range(count)), 1e-9))
        for k in range(count)])
    nearest = lambda column, letter, count, excess: F.least(F.lit(1.0), *[
        jensen_shannon(F.col(column), listed(row, letter, count), F.col(excess))
        for row in references]) if references else F.lit(0.0)
    rows = rows.withColumn("class_distance", nearest("classes", "c", kinds, "class_excess")) \
        .withColumn("word_distance", nearest("common", "w", words, "word_excess"))
    near = (F.col("class_distance") <= max_class_distance) & (F.col("word_distance") <= max_word_distance)
    return rows.select(key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       "base_failed", (~F.col("base_failed") & near).alias("kept"),
                       "class_distance", "word_distance")
