"""Identify the language of texts with error-correcting output codes.

Every language has a codeword of bits.  For each bit a linear classifier over
hashed character n-grams tells the languages with a one from those with a
zero; the text gets the language whose codeword loses least against all the
classifiers' outputs.  Wrong bits are outvoted, and a narrow win is flagged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwise.llm.text_batches import LOWER, text_slices

#: Bits of the n-gram hash: the size of each classifier.
HASH_BITS = 14
#: Labelled texts that the classifiers are fitted on, at most for each language.
SAMPLE_PER_LANGUAGE = 3000
UNKNOWN = "und"


def codewords(n: int) -> np.ndarray:
    """A ``n`` x bits matrix of +1 and -1 whose rows differ in about half of the bits or more.

    All ways to split up to five languages in two; beyond that, the columns of
    the least similar of 200 random codes of ``10 log2(n)`` bits.
    """
    if n <= 5:
        splits = np.arange(1, 2 ** max(n - 1, 1)) if n > 1 else np.arange(1)
        return (((splits[None, :] >> np.arange(n)[:, None]) & 1) * 2 - 1).astype(np.float32)
    rng, bits = np.random.default_rng(7), int(np.ceil(10 * np.log2(n)))
    codes = [rng.choice([-1.0, 1.0], (n, bits)) for _ in range(200)]
    return min(codes, key=lambda c: np.abs(c @ c.T - bits * np.eye(n)).max()).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """``weights``: one row for each hashed n-gram, one column for each bit."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, margins: np.ndarray) -> np.ndarray:
        """Probability of each language: a softmax over the bits' weighted logistic losses.

        A bit weighs as much as its classifier is sure of it.
        """
        sure = np.abs(np.tanh(margins))[:, None, :]
        loss = (sure * np.logaddexp(0, -margins[:, None, :] * self.code[None])).sum(axis=2)
        e = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return e / e.sum(axis=1, keepdims=True)


def hashed_grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the three bytes from every position, lower case, and where each text's begin."""
    low = LOWER[data].astype(np.uint32)
    value = np.zeros(len(data), np.uint32)
    if len(data) > 2:
        value[:-2] = low[:-2] << 16 | low[1:-1] << 8 | low[2:]
    grams = (value * np.uint32(2654435761)) >> np.uint32(32 - HASH_BITS)
    inside = np.ones(len(data), bool)  # not the last two bytes of a text
    for back in (1, 2):
        end = bounds[1:] - back
        inside[end[end >= bounds[:-1]]] = False
    starts = np.zeros(len(data) + 1, np.int64)
    np.cumsum(inside, out=starts[1:])
    return grams[inside], starts[bounds]


def profiles(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Share of each hashed n-gram in each text."""
    grams, starts = hashed_grams(data, bounds)
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(starts))
    counts = np.bincount(doc << HASH_BITS | grams, minlength=(len(bounds) - 1) << HASH_BITS)
    counts = counts.reshape(len(bounds) - 1, -1).astype(np.float32)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def train(labelled: DataFrame, text_column: str = "text", language_column: str = "lang",
          per_language: int = SAMPLE_PER_LANGUAGE, steps: int = 300) -> LanguageModel:
    """Fit one classifier for each bit on at most ``per_language`` texts of each language.

    Rows without text or language teach nothing; a model without any language
    takes every text for ``und``.  The sample is drawn by a hash of the text,
    so it is the same in any partitioning, and copies are drawn together;
    executors reduce it to mean n-gram profiles of a few texts each, so that
    the driver gets numbers of a fixed size.
    """
    rows = labelled.where(F.col(text_column).isNotNull() & F.col(language_column).isNotNull()).select(
        F.col(language_column).alias("language"), F.col(text_column).alias("text"))
    sizes = {r["language"]: r["n"] for r in rows.groupBy("language").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), np.zeros((0, 1)), np.zeros((1 << HASH_BITS, 1), np.float32), np.zeros(1, np.float32))
    groups = max(1, per_language // 30)
    share = F.create_map(*[x for k in languages for x in (F.lit(k), F.lit(min(1.0, per_language / sizes[k])))])
    drawn = rows.withColumn("draw", F.pmod(F.xxhash64("text"), F.lit(1 << 30)))
    drawn = drawn.where(F.col("draw") < share[F.col("language")] * (1 << 30)).select(
        "language", (F.col("draw") % groups).cast("int").alias("part"), "text")

    def packed(total: dict[tuple[str, int], np.ndarray]) -> Iterator[pa.RecordBatch]:
        for (language, part), p in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([language]), pa.array([part], pa.int32()), pa.array([p.astype("<f8").tobytes()], pa.binary())],
                                             ["language", "part", "profile"])

    def profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            keys = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            for row, data, bounds in text_slices(batch.column(2), 200_000):
                for i, p in enumerate(profiles(data, bounds)):
                    key = keys[row + i]
                    total[key] = total.get(key, 0.0) + p.astype(float)
        yield from packed(total)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            for language, part, profile in zip(*[c.to_pylist() for c in batch.columns]):
                total[language, part] = total.get((language, part), 0.0) + np.frombuffer(profile, "<f8")
        yield from packed(total)

    schema = "language string, part int, profile binary"
    sums = drawn.mapInArrow(profiled, schema).repartition("language", "part").mapInArrow(summed, schema).collect()
    means = [(languages.index(r["language"]), p / p.sum()) for r in sorted(sums, key=lambda r: (r["language"], r["part"]))
             if (p := np.frombuffer(r["profile"], "<f8")).sum() > 0]
    x = np.array([p for _, p in means], np.float32).reshape(-1, 1 << HASH_BITS)
    y = np.array([language for language, _ in means], np.int64)
    return fit(x, y, languages, steps)


def fit(x: np.ndarray, y: np.ndarray, languages: tuple[str, ...], steps: int = 300) -> LanguageModel:
    """Logistic regression of every bit on the square roots of n-gram shares."""
    code = codewords(len(languages))
    features, target = np.sqrt(x), code[y]
    bits = target.shape[1]
    weights, bias = np.zeros((features.shape[1], bits), np.float32), np.zeros(bits, np.float32)
    balance = (1.0 / np.bincount(y, minlength=len(languages)))[y][:, None] if len(y) else np.ones((0, 1))
    balance = balance / max(balance.sum(), 1e-9)
    for _ in range(steps):
        wrong = target * balance / (1 + np.exp(np.clip(target * (features @ weights + bias), -30, 30)))
        weights += 20 * (features.T @ wrong - 1e-4 * weights)
        bias += 2 * wrong.sum(axis=0)
    return LanguageModel(languages, code, weights.astype(np.float32), bias.astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",),
             ambiguous_below: float = 0.6) -> DataFrame:
    """Language of every whole text, beside the columns ``keep``.

    ``lang_pred`` is one of the model's languages, or ``und`` with score 0 if
    the text is NULL or has no letter; ``score`` is its probability, and
    ``ambiguous`` marks those below ``ambiguous_below``.  Repeated rows each
    get the same result.
    """
    if not model.languages:
        return docs.select(*keep, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("ambiguous"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2**HASH_BITS rows, whatever the corpus
    schema = T.StructType([*[docs.schema[c] for c in keep], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()), T.StructField("ambiguous", T.BooleanType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        names = np.array([*m.languages, UNKNOWN], object)
        for batch in batches:
            lettered = batch.column(len(keep) + 1).to_numpy(zero_copy_only=False).astype(bool)
            for row, data, bounds in text_slices(batch.column(len(keep)), 300_000):
                has_letter = lettered[row: row + len(bounds) - 1]
                margins = np.stack([profile_margins(data[a:b], m) for a, b in zip(bounds[:-1], bounds[1:])])
                score = m.scores(margins)
                best = np.where(has_letter, score.argmax(axis=1), len(m.languages))
                top = np.where(has_letter, score.max(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(i).slice(row, len(best)) for i in range(len(keep))],
                     pa.array(names[best], pa.string()), pa.array(top.astype(np.float64)), pa.array(has_letter & (top < ambiguous_below))], schema.names)

    letter = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    return docs.select(*keep, F.col(text_column).alias("__text"), letter.alias("__letter")).mapInArrow(predict, schema)


def profile_margins(data: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Output of every bit's classifier for one text."""
    grams, _ = hashed_grams(data, np.array([0, len(data)]))
    counts = np.bincount(grams, minlength=1 << HASH_BITS)
    seen = np.flatnonzero(counts)
    return np.sqrt(counts[seen] / max(len(grams), 1)).astype(np.float32) @ model.weights[seen] + model.bias
