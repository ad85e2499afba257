"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit there is one binary classifier over
hashed letter trigrams that tells the languages with a 1 from those with a 0. A text's
margins on all bits are compared with every codeword, wrong signs costing the more the
surer and the more reliable the bit is; the nearest codeword names the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldflow.llm.texts import byte_blocks

GRAM_BITS = 16
GRAMS = 1 << GRAM_BITS
UNKNOWN = "und"
LETTER = r"\p{L}"


def _letter_codes() -> np.ndarray:
    """Byte to 6-bit code: 0 for all that is no letter, a-z, then the bytes of UTF-8 letters."""
    codes = np.zeros(256, dtype=np.uint32)
    codes[ord("a"):ord("z") + 1] = np.arange(1, 27)
    codes[0x80:0xC0] = 27 + (np.arange(64) & 31)
    codes[0xC0:] = 59 + (np.arange(64) % 5)
    return codes


CODES = _letter_codes()


def _grams(data: np.ndarray) -> np.ndarray:
    """Hashed trigram that starts at each byte; trigrams without a letter are 0."""
    codes = CODES[data]
    if len(codes) < 3:
        return np.zeros(0, dtype=np.uint32)
    packed = codes[:-2] | (codes[1:-1] << np.uint32(6)) | (codes[2:] << np.uint32(12))
    return (packed * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)


def gram_counts(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Trigram counts per language over all given texts: ``(lang, counts)``.

    Each task adds up its own texts first and sends one array per language. Rows with a
    null text or language are left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = pc.utf8_lower(batch.column(0)), batch.column(1).dictionary_encode()
            names, which = langs.dictionary.to_pylist(), langs.indices.to_numpy()
            for first, stop, data, offsets in byte_blocks(texts):
                grams = _grams(data)
                owner = np.repeat(which[first:stop], np.diff(offsets))[:len(grams)]
                for k in np.unique(which[first:stop]):
                    found = np.bincount(grams[owner == k], minlength=GRAMS)
                    totals[names[k]] = totals.get(names[k], 0) + found
        if totals:
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array(list(totals), pa.string()),
                "counts": pa.array([x.astype(np.int64) for x in totals.values()],
                                   pa.list_(pa.int64()))})

    rows = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()) \
        .select(F.col(text).cast("string"), F.col(lang).cast("string"))
    parts = rows.mapInArrow(count, "lang string, counts array<bigint>")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, total = None, np.zeros(GRAMS, dtype=np.int64)
        for batch in batches:
            for k in range(batch.num_rows):
                name = batch.column("lang")[k].as_py()
                total += batch.column("counts")[k].values.to_numpy()
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array([name], pa.string()),
            "counts": pa.array([total], pa.list_(pa.int64()))})

    # A first sum per language and group of tasks keeps the last one small.
    near = parts.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(64)))
    return near.groupBy("lang", "part").applyInArrow(add, "lang string, counts array<bigint>") \
        .groupBy("lang").applyInArrow(add, "lang string, counts array<bigint>")


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A +1/-1 codeword per language.

    Up to 7 languages get every way to split them in two (the exhaustive code, whose words
    all differ in more than half of the bits); more get the best of many random codes.
    """
    if languages <= 1:
        return np.ones((languages, 1), dtype=np.int8)
    if languages <= 7:
        splits = np.arange(1, 1 << (languages - 1))
        bits = (splits[None, :] >> np.arange(languages)[:, None]) & 1
        return (1 - 2 * bits).astype(np.int8)
    draw = np.random.default_rng(seed)
    length = int(np.ceil(10 * np.log2(languages)))
    best, widest = None, -1
    for _ in range(200):
        code = draw.choice(np.array([-1, 1], dtype=np.int8), size=(languages, length))
        apart = (length - code.astype(int) @ code.T.astype(int)) // 2
        np.fill_diagonal(apart, length)
        if (np.abs(code.sum(axis=0)) < languages).all() and apart.min() > widest:
            best, widest = code, apart.min()
    return best


@dataclass
class LanguageModel:
    """Learned languages, their codewords, trigram weights per bit and the bits' reliability.

    ``typical`` is the mean margin, on the side of its codeword, of each language's own texts.
    """

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray
    typical: np.ndarray


def train(docs: DataFrame, text: str = "text", lang: str = "lang",
          smoothing: float = 0.5) -> LanguageModel:
    """Learn from every labelled text; only one count array per language reaches the driver."""
    rows = sorted(gram_counts(docs, text, lang).collect(), key=lambda row: row.lang)
    languages = [row.lang for row in rows]
    code = codewords(len(languages))
    if not rows:
        return LanguageModel([], code, np.zeros((GRAMS, 1), np.float32), np.ones(1), np.zeros(0))
    counts = np.array([row.counts for row in rows], dtype=np.float64)
    empty = int(_grams(np.frombuffer(b"   ", dtype=np.uint8))[0])
    counts[:, empty] = 0
    share = (counts + smoothing) / (counts + smoothing).sum(axis=1, keepdims=True)
    weights = np.zeros((GRAMS, code.shape[1]), dtype=np.float32)
    reliability = np.ones(code.shape[1])
    for bit in range(code.shape[1]):
        ones, zeros = code[:, bit] > 0, code[:, bit] < 0
        if ones.any() and zeros.any():
            weights[:, bit] = np.log(share[ones].mean(axis=0) / share[zeros].mean(axis=0))
            # How far the bit's margin lies on the right side for its weakest language.
            reliability[bit] = max(1e-3, (share @ weights[:, bit] * code[:, bit]).min())
    weights[empty] = 0
    own = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(languages, code, weights, reliability / reliability.mean(),
                         (own @ weights * code).mean(axis=1))


def _margins(texts: pa.Array, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean trigram weight per text and bit, and the number of trigrams with a letter."""
    margins = np.zeros((len(texts), weights.shape[1]))
    sizes = np.zeros(len(texts))
    for first, stop, data, offsets in byte_blocks(texts):
        grams = _grams(data)
        # Trigrams that reach into the next text are left out.
        starts, ends = offsets[:-1], offsets[1:] - 2
        full = np.flatnonzero(ends > starts)
        if not len(full):
            continue
        cuts = np.stack([starts[full], ends[full]], axis=1).ravel()
        if cuts[-1] == len(grams):
            cuts = cuts[:-1]
        used = (grams != 0).astype(np.float64)
        sizes[first + full] = np.add.reduceat(used, cuts)[::2]
        for bit in range(weights.shape[1]):
            found = np.add.reduceat(weights[grams, bit], cuts, dtype=np.float64)[::2]
            margins[first + full, bit] = found
    return margins / np.maximum(sizes, 1)[:, None], sizes


def decode(margins: np.ndarray, sizes: np.ndarray, model: LanguageModel
           ) -> tuple[np.ndarray, np.ndarray]:
    """Loss-weighted decoding: the index of the nearest codeword and its share of belief.

    A bit's loss grows with its margin on the wrong side; margins count for more in longer
    texts, whose mean weights are surer. Equal losses go to the first language.
    """
    sure = margins * np.sqrt(np.minimum(sizes, 400))[:, None]
    agree = sure[:, None, :] * model.code[None, :, :]
    loss = (np.logaddexp(0, -agree) * model.reliability).sum(axis=2)
    belief = np.exp(loss.min(axis=1, keepdims=True) - loss)
    best = loss.argmin(axis=1)
    return best, belief[np.arange(len(best)), best] / belief.sum(axis=1)


def is_foreign(margins: np.ndarray, sizes: np.ndarray, best: np.ndarray, model: LanguageModel,
               least: float) -> np.ndarray:
    """Whether texts lie too far from even the nearest codeword to be in its language.

    That is so if a text's mean margin on the codeword's side is under ``least`` times the
    typical one. Short texts vary more and get an allowance for it. A single learned language
    has no margins, so nothing is foreign to it.
    """
    near = (margins * model.code[best]).mean(axis=1)
    return near < (least - 1 / np.sqrt(np.maximum(sizes, 1))) * model.typical[best]


def identify(docs: DataFrame, model: LanguageModel, text: str = "text",
             ambiguous_below: float = 0.6, keep: list[str] | None = None,
             foreign_below: float | None = None) -> DataFrame:
    """The language of every whole text.

    Returns the columns ``keep`` (default: all but the text) and ``lang_pred``, ``score``
    (0 to 1) and ``ambiguous`` (a second codeword is almost as near). A text that is null
    or has no letter gets ``und``, score 0 and ambiguous; with ``foreign_below`` (see
    ``is_foreign``) so does one in no learned language. Input columns with the names of
    the results are left out.
    """
    made = ["lang_pred", "score", "ambiguous"]
    keep = [c for c in (keep if keep is not None else docs.columns)
            if c not in made and (keep is not None or c != text)]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            lettered = pc.fill_null(pc.match_substring_regex(texts, LETTER), False)
            known = lettered.to_numpy(zero_copy_only=False) & bool(model.languages)
            which = np.full(len(texts), len(model.languages))
            score = np.zeros(len(texts))
            if known.any():
                margins, sizes = _margins(pc.utf8_lower(texts), model.weights)
                best, belief = decode(margins, sizes, model)
                if foreign_below is not None:
                    known &= ~is_foreign(margins, sizes, best, model, foreign_below)
                which[known], score[known] = best[known], belief[known]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names[which], pa.string()), pa.array(score),
                 pa.array(score < ambiguous_below)], schema_names)

    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(text).cast("string").alias("_text"))
    schema_names = [*keep, *made]
    schema = rows.drop("_text").schema.add("lang_pred", "string").add("score", "double") \
        .add("ambiguous", "boolean")
    return rows.mapInArrow(predict, schema)
