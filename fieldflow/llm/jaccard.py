"""Exact n-gram Jaccard join with a token-group matrix.

Documents are sets of word shingles. Similar documents are put into groups; a group keeps
the union of its members' shingles. A document's overlap with a union bounds its overlap
with every member, so only groups whose bound reaches the threshold are opened and compared
member by member. The links found are merged into components.

What keeps the work in proportion to the input:

* equal sets are collapsed to their smallest id before anything is compared;
* two sets with a Jaccard similarity of at least t differ in few shingles, so in any common
  order they share some of their first ones: k of the first ``n - ceil(t * n) + k``. Only these
  are exchanged, and only documents and groups that share enough go on. Shingles known to be frequent come last in that order,
  so that a line found everywhere brings nobody together;
* a large group is compared in blocks of bounded size, where copies linked to the most typical
  member aren't compared with each other. A block reports a spanning forest of its links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from fieldflow.llm.texts import byte_blocks, is_space_table, mix, span_hashes, word_spans
from fieldflow.operators.components import components
from fieldflow.session import materialize

SPACE = is_space_table()

# Shingles that one block of a group holds at most, unless a single document has more.
BLOCK_SHINGLES = 2_000_000


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, with A-Z lower-cased.

    A text with fewer words is one shingle of all its words; without words, or null, none.
    """
    for first, stop, data, offsets in byte_blocks(pc.ascii_lower(texts)):
        starts, ends, docs = word_spans(data, offsets, SPACE)
        hashes = span_hashes(data, starts, ends)
        cuts = np.searchsorted(docs, np.arange(stop - first + 1))
        # Each word is mixed in before the next one, the first too, so that their order counts.
        grams = mix(hashes[:max(len(hashes) - words + 1, 0)])
        for k in range(1, words):
            grams = mix(grams ^ hashes[k:k + len(grams)])
        for lo, hi in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            if hi - lo >= words:
                found = np.sort(grams[lo:hi - words + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            else:
                short = mix(hashes[lo:lo + 1])
                for k in range(lo + 1, hi):
                    short = mix(short ^ hashes[k])
                yield short if hi > lo else hashes[:0]


def _arrays(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    values = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def frequent_shingles(docs: DataFrame, text: str, words: int, sample_rows: int,
                      at_least: int = 8) -> np.ndarray:
    """Shingles found in ``at_least`` documents of a sample of about ``sample_rows``.

    They only set the order in which shingles are compared; any order gives the same links.
    """
    total = docs.count()
    if not total:
        return np.zeros(0, np.uint64)
    sample = docs.sample(min(1.0, sample_rows / total), seed=11)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(0), words))
            values, counts = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]),
                                       return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values.view(np.int64)), pa.array(counts.astype(np.int64))],
                ["shingle", "docs"])

    found = sample.select(F.col(text).cast("string")).mapInArrow(
        gather, "shingle bigint, docs bigint")
    rows = found.groupBy("shingle").agg(F.sum("docs").alias("docs")) \
        .where(F.col("docs") >= at_least).select("shingle").toArrow()
    return np.sort(rows["shingle"].to_numpy().astype(np.int64).view(np.uint64))


def _least_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Shingles a partner must share at least with a set of this size."""
    return -(-sizes * percent // 100)


def _head_size(n: int, percent: int) -> int:
    """How many first shingles of a set are exchanged: one in twenty must be shared, or one."""
    return min(n, n - int(_least_overlap(n, percent)) + n // 20 + 1)


class TokenMatrix:
    """The union of some sets' shingles, and which of the sets hold each of them."""

    def __init__(self, sets: list[np.ndarray], members: np.ndarray):
        self.members = members
        self.sizes = np.array([len(sets[m]) for m in members], dtype=np.int64)
        tokens = np.concatenate([np.zeros(0, np.uint64), *(sets[m] for m in members)])
        order = np.argsort(tokens, kind="stable")
        self.owners = np.repeat(np.arange(len(members)), self.sizes)[order]
        self.union, self.firsts = np.unique(tokens[order], return_index=True)
        self.counts = np.diff(np.append(self.firsts, len(tokens)))

    def most_typical(self) -> int:
        """The member whose shingles are found in most others on average: the likely original."""
        spread = np.bincount(self.owners, weights=np.repeat(self.counts, self.counts), minlength=len(self.members))
        return int(self.members[np.argmax(spread / self.sizes)])

    def similar_to(self, one: np.ndarray, percent: int) -> np.ndarray:
        """Members whose similarity with the set ``one`` reaches ``percent``.

        They are opened only if the overlap with the union allows it.
        """
        at = np.searchsorted(self.union, one)
        at[at == len(self.union)] = 0
        at = at[self.union[at] == one]
        if len(at) < _least_overlap(len(one), percent):
            return self.members[:0]
        counts = self.counts[at]
        places = np.repeat(self.firsts[at] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
        shared = np.bincount(self.owners[places + np.arange(len(places))], minlength=len(self.members))
        return self.members[100 * shared >= percent * (len(one) + self.sizes - shared)]


def _like_one(sets: list[np.ndarray], one: np.ndarray, percent: int) -> np.ndarray:
    """Which sets have a similarity of at least ``percent`` with the set ``one``."""
    shared = np.array([len(s) - np.count_nonzero(one[np.minimum(np.searchsorted(one, s), len(one) - 1)] != s)
                       for s in sets])
    return 100 * shared >= percent * (np.array([len(s) for s in sets]) + len(one) - shared)


def compare_block(sets: list[np.ndarray], is_member: np.ndarray, asks: np.ndarray,
                  ids: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between the sets that ask and the members of a group's block.

    A member may ask, too. All sets are held against the most typical member first. Those linked to
    it are in one component already, so they are compared only with members that aren't; that keeps
    the work for many copies of one text in proportion to their number. Returns a spanning
    forest of the links found.
    """
    everyone = TokenMatrix(sets, np.flatnonzero(is_member))
    first = everyone.most_typical()
    joined = _like_one(sets, sets[first], percent)
    others = TokenMatrix(sets, everyone.members[~joined[everyone.members]])
    roots = np.arange(len(sets))
    roots[joined] = first

    def root(k: int) -> int:
        while roots[k] != k:
            roots[k] = roots[roots[k]]
            k = roots[k]
        return k

    links = [(int(ids[first]), int(ids[k])) for k in np.flatnonzero(joined) if k != first]
    for q in np.flatnonzero(asks).tolist():
        matrix = others if joined[q] else everyone
        if not len(matrix.members):
            continue
        for m in matrix.similar_to(sets[q], percent).tolist():
            a, b = root(q), root(m)
            if a != b:
                roots[max(a, b)] = min(a, b)
                links.append((int(ids[q]), int(ids[m])))
    return links


def similar_components(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 5,
                       percent: int = 80, sample_rows: int = 20_000) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Returns per row ``key``, ``n_shingles`` (size of its set) and ``component_id`` (smallest
    key that links reach, its own included). A row without words has an empty set and is
    linked with nothing. ``key`` must be a unique, non-null integer.
    """
    source = docs.select(F.col(key).cast("bigint").alias("doc"),
                         F.col(text).cast("string").alias("text"))
    frequent = docs.sparkSession.sparkContext.broadcast(
        frequent_shingles(source, "text", words, sample_rows))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = frequent.value
        for batch in batches:
            sizes, ones, twos, heads = [], [], [], []
            for found in shingle_sets(batch.column(1), words):
                sizes.append(len(found))
                # Two sums over hashes: equal sets have equal sums, others meet by chance.
                ones.append(found.sum(dtype=np.uint64))
                twos.append((found * found).sum(dtype=np.uint64))
                if len(common) and len(found):
                    at = np.minimum(np.searchsorted(common, found), len(common) - 1)
                    late = common[at] == found
                    found = np.concatenate([found[~late], found[late]])
                heads.append(found[:_head_size(len(found), percent)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(sizes, np.int64)),
                 pa.array(np.array(ones, np.uint64).view(np.int64)),
                 pa.array(np.array(twos, np.uint64).view(np.int64)), _arrays(heads)],
                ["doc", "n", "one", "two", "head"])

    sets = materialize(source.mapInArrow(
        summarise, "doc bigint, n bigint, one bigint, two bigint, head array<bigint>"))
    # Equal sets: the smallest id stands for all of them.
    firsts = materialize(sets.where("n > 0").groupBy("one", "two").agg(F.min("doc").alias("first")))
    heads = sets.join(firsts.select(F.col("first").alias("doc")), "doc") \
        .select("doc", "n", F.size("head").alias("width"), F.explode("head").alias("shingle"))
    # Linked sets differ in size by a factor of 100 / percent at most. With sizes in classes of
    # that width, and every document also in the class above its own, they share a class.
    width = math.log(100 / percent + 1e-4)
    size_class = F.floor(F.log("n") / width)
    met = lambda rows, *keys: rows.withColumn("docs", F.count("*").over(Window.partitionBy(*keys))) \
        .where("docs > 1").drop("docs")
    shared = materialize(met(
        met(heads, "shingle").withColumn("class", F.explode(F.array(size_class, size_class + 1))),
        "shingle", "class"))

    links = _compare_groups(source, shared, words, percent)
    joined = components(links)
    members = firsts.join(joined.withColumnRenamed("id", "first"), "first", "left") \
        .select("one", "two", F.coalesce("component", "first").alias("component"))
    return sets.select("doc", "n", "one", "two").join(members, ["one", "two"], "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc")).alias("component_id"))


def _compare_groups(source: DataFrame, shared: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(src, dst)`` among the documents of ``shared``, which meet where ``shingle`` and
    size ``class`` are equal."""
    # The document that shares most of its first shingles is likely the original of a
    # group of edited copies. Each document joins the leader it shares most shingles with.
    # The partner may be smaller and then promises fewer shared ones.
    enough = F.floor(F.col("n") * percent / 2000) + 1
    fame = shared.groupBy("doc").agg(
        F.count_distinct("shingle").alias("met"), F.first("n").alias("n"), F.first("width").alias("width")) \
        .where(F.col("met") >= enough).select("doc", (F.col("met") / F.col("width")).alias("fame"))
    shared = materialize(shared.join(fame, "doc"))
    leaders = shared.groupBy("shingle", "class").agg(
        F.max(F.struct("fame", (-F.col("doc")).alias("minus"))).alias("top"))
    named = shared.join(leaders, ["shingle", "class"]) \
        .select("shingle", "doc", "n", (-F.col("top.minus")).alias("leader"))
    group_of = materialize(
        named.groupBy("doc", "leader").agg(F.count("*").alias("times"), F.first("n").alias("n"))
        .groupBy("doc").agg(F.max(F.struct("times", (-F.col("leader")).alias("minus"))).alias("top"),
                            F.first("n").alias("n"))
        .select("doc", "n", (-F.col("top.minus")).alias("group")))
    # A leader's own leader is at least as good, so groups that follow each other join up.
    for _ in range(3):
        above = group_of.select(F.col("doc").alias("group"), F.col("group").alias("above"))
        group_of = group_of.join(above, "group").select("doc", "n", F.col("above").alias("group"))
    group_of = materialize(group_of)
    # Which groups share enough first shingles. One direction is enough: the members of the
    # group with fewer are held against the other one.
    unions = shared.select("doc", "shingle", "class").join(group_of, "doc") \
        .groupBy("shingle", "class", "group").agg(F.min("n").alias("n"))
    others = unions.select("shingle", "class", F.col("group").alias("other"))
    pairs = unions.join(others, ["shingle", "class"]).where("group < other") \
        .groupBy("group", "other").agg(F.count("*").alias("met"), F.min("n").alias("n")) \
        .where(F.col("met") >= enough).select("group", "other")
    sizes = group_of.groupBy("group").agg(F.count("*").alias("size"))
    pairs = pairs.join(sizes, "group") \
        .join(sizes.select(F.col("group").alias("other"), F.col("size").alias("other_size")), "other") \
        .select(F.expr("if(size <= other_size, group, other)").alias("group"),
                F.expr("if(size <= other_size, other, group)").alias("other"))
    asked = group_of.join(pairs, "group").select("doc", "n", F.col("other").alias("group"))
    rows = group_of.withColumn("member", F.lit(True)) \
        .unionByName(asked.withColumn("member", F.lit(False)))
    # Blocks: members are dealt over the rows of a grid, all that is held against them over
    # its columns. One cell suffices for all but the largest groups.
    weight = lambda rows: F.ceil(F.sum(F.when(rows, F.col("n")).otherwise(0)) / BLOCK_SHINGLES)
    grid = rows.groupBy("group").agg(
        F.greatest(weight(F.col("member")), F.lit(1)).alias("down"),
        F.greatest(weight(F.lit(True)), F.lit(1)).alias("across"))
    part = lambda count: F.pmod(F.xxhash64("doc"), F.col(count))
    cells = rows.join(grid, "group")
    as_member = cells.where("member").select(
        "group", part("down").alias("row"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("across") - 1)).alias("column"),
        "doc", F.lit(True).alias("member"), F.expr("down = 1 and across = 1").alias("asks"))
    as_query = cells.where("not member or down > 1 or across > 1").select(
        "group", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("down") - 1)).alias("row"),
        part("across").alias("column"), "doc", F.lit(False).alias("member"),
        F.lit(True).alias("asks"))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _arrays(list(shingle_sets(batch.column(1), words)))],
                ["doc", "shingles"])

    whole = materialize(source.join(group_of.select("doc"), "doc").select("doc", "text")
                        .mapInArrow(full_sets, "doc bigint, shingles array<bigint>"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        lists = table["shingles"].combine_chunks()
        values, cuts = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
        sets = [values[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        member = table["member"].to_numpy()
        links = compare_block(sets, member, table["asks"].to_numpy(), table["doc"].to_numpy(),
                              percent) if member.any() else []
        return pa.table({"src": pa.array([a for a, _ in links], pa.int64()),
                         "dst": pa.array([b for _, b in links], pa.int64())})

    return as_member.unionByName(as_query).join(whole, "doc") \
        .groupBy("group", "row", "column").applyInArrow(compare, "src bigint, dst bigint")
