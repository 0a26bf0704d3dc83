"""Tell good documents from bad ones by two views that teach each other.

One classifier sees the text: its words and its style.  The other sees the
page's metadata.  Each labels the unlabelled documents that it is sure of, and
the other learns from them in the next round.  In the end both are calibrated
on labelled documents that neither has seen, and their weighted sum scores the
whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwise.llm.text_batches import Words, text_slices
from cardwise.llm.tokenizing import forget_encoders

#: Labelled documents, and as many unlabelled ones, that the classifiers are fitted on, at most.
SAMPLE = 10_000
ROUNDS = 3
#: A view passes on what it holds for good or bad with at least this probability.
CONFIDENT = 0.97

_SPACED = np.arange(256, dtype=np.uint8)  # letters, digits and bytes beyond ASCII; all else is a gap
_SPACED[[c for c in range(128) if not chr(c).isalnum()]] = 0x20
_UPPER, _SYMBOL, _DIGIT = (np.isin(np.arange(256), [ord(c) for c in cs]) for cs in (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "#*$%&|<>!{}[]=_~^\\@", "0123456789"))
#: Steps at which a style measure or a word's weight begins to count on its own.
_STEPS = np.array([0.01, 0.03, 0.08, 0.2, 0.5])
_WORD_STEPS = np.array([0.5, 1.0, 1.5, 2.0, 3.0, 4.0])


def text_view(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Style measures of each text, and the sorted hashes of its distinct words."""
    words = Words(_SPACED[data], bounds, lower=True)
    sums = lambda flags, cuts: np.diff(np.r_[0, np.cumsum(flags)][cuts]).astype(float)
    size, count = np.maximum(np.diff(bounds), 1), np.maximum(words.counts(), 1)
    same = np.r_[False, (words.hash[1:] == words.hash[:-1]) & (words.doc[1:] == words.doc[:-1])] if len(words.hash) else np.zeros(0, bool)
    hashes = (words.hash >> np.uint64(32)).astype(np.uint32)
    sets = [np.unique(hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]
    repeated = 1 - np.array([len(s) for s in sets]) / count
    style = np.stack([sums(_UPPER[data], bounds) / size, sums(_SYMBOL[data], bounds) / size, sums(_DIGIT[data], bounds) / size,
                      sums(same, words.first) / count, np.maximum(repeated - 0.5, 0)], axis=1)
    return style, sets


def logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weighted ridge logistic regression by Newton steps; the last coefficient is the bias."""
    x = np.c_[x, np.ones(len(x))]
    beta, penalty = np.zeros(x.shape[1]), np.r_[np.full(x.shape[1] - 1, ridge), 1e-3]
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(hessian, x.T @ (weight * (y - p)) - penalty * beta)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-5:
            break
    return beta


def _linear(x: np.ndarray, beta: np.ndarray) -> np.ndarray:
    return x @ beta[:-1] + beta[-1]


@dataclass(frozen=True)
class TextModel:
    """``words`` and ``weights``: how surely a word speaks against a text; ``beta``: over style and the two worst words."""

    words: np.ndarray
    weights: np.ndarray
    beta: np.ndarray

    @staticmethod
    def lexicon(sets: list[np.ndarray], good: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words that bad texts have more often, with the lower end of their log odds' confidence interval."""
        flat = np.concatenate([np.zeros(0, np.uint32), *sets])
        words, at = np.unique(flat, return_inverse=True)
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        bad, fine = (np.bincount(at, weight[owner] * (good[owner] == g), len(words)) for g in (0, 1))
        odds = np.log((bad + 0.5) / (weight[good == 0].sum() + 1)) - np.log((fine + 0.5) / (weight[good == 1].sum() + 1))
        odds -= 2 * np.sqrt(1 / (bad + 0.5) + 1 / (fine + 0.5))
        return words[odds > _WORD_STEPS[0]], odds[odds > _WORD_STEPS[0]]

    @staticmethod
    def features(style: np.ndarray, sets: list[np.ndarray], words: np.ndarray, weights: np.ndarray) -> np.ndarray:
        worst = np.zeros((len(sets), 2))
        if len(words):
            flat = np.concatenate([np.zeros(0, np.uint32), *sets])
            at = np.minimum(np.searchsorted(words, flat), len(words) - 1)
            hit = np.flatnonzero(words[at] == flat)
            owner, value = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[hit], weights[at[hit]]
            np.maximum.at(worst[:, 0], owner, value)
            np.add.at(worst[:, 1], owner, value)
            worst[:, 1] -= worst[:, 0]
        steps = (style[:, :, None] > _STEPS).reshape(len(style), style.shape[1] * len(_STEPS))
        return np.c_[steps, worst[:, :1] > _WORD_STEPS, worst[:, 1:] > _WORD_STEPS].astype(float)

    @classmethod
    def fit(cls, style: np.ndarray, sets: list[np.ndarray], good: np.ndarray, weight: np.ndarray) -> TextModel:
        """Each half is described by the other half's words, so that no text vouches for its own."""
        half = np.arange(len(good)) % 2
        x = np.zeros((len(good), style.shape[1] * len(_STEPS) + 2 * len(_WORD_STEPS)))
        for h in (0, 1):
            other, own = np.flatnonzero(half != h), np.flatnonzero(half == h)
            words, weights = cls.lexicon([sets[i] for i in other], good[other], weight[other])
            x[own] = cls.features(style[own], [sets[i] for i in own], words, weights)
        return cls(*cls.lexicon(sets, good, weight), logistic(x, good, weight))

    def score(self, style: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
        return _linear(self.features(style, sets, self.words, self.weights), self.beta)


@dataclass(frozen=True)
class MetadataModel:
    """Smoothed log odds of every value of every metadata column seen in the sample."""

    values: np.ndarray
    odds: np.ndarray

    @classmethod
    def fit(cls, columns: np.ndarray, good: np.ndarray, weight: np.ndarray, smoothing: float = 50.0) -> MetadataModel:
        values, at = np.unique(columns, return_inverse=True)
        at, repeated = at.reshape(-1), np.repeat(weight, columns.shape[1])
        total = np.bincount(at, repeated, len(values))
        fine = np.bincount(at, repeated * np.repeat(good, columns.shape[1]), len(values))
        share = np.clip(np.average(good, weights=weight), 0.01, 0.99)
        rate = (fine + smoothing * share) / (total + smoothing)
        return cls(values, np.log(rate / (1 - rate)) - np.log(share / (1 - share)))

    def score(self, columns: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.values, columns), len(self.values) - 1)
        return np.where(self.values[at] == columns, self.odds[at], 0.0).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    text: TextModel
    metadata: MetadataModel
    combine: np.ndarray

    def probability(self, style: np.ndarray, sets: list[np.ndarray], columns: np.ndarray) -> np.ndarray:
        """Probability that a document is good, by both views."""
        both = np.c_[self.text.score(style, sets), self.metadata.score(columns)]
        return 1 / (1 + np.exp(-np.clip(_linear(both, self.combine), -30, 30)))


def _view(docs: DataFrame, text_column: str, metadata: tuple[str, ...]) -> list[Column]:
    """The text and one hash for each metadata column; numbers count by their power of two."""
    def bucket(c: str) -> Column:
        number = isinstance(docs.schema[c].dataType, T.NumericType)
        return F.floor(F.log2(F.greatest(F.col(c).cast("double"), F.lit(0.0)) + 1)) if number else F.col(c)
    return [F.col(text_column).alias("__text"), F.array(*[F.xxhash64(F.lit(c), bucket(c)) for c in metadata]).alias("__meta")]


def _sample(docs: DataFrame, columns: list[Column], width: int, size: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
    """Both views (``width`` metadata columns) and the labels of at most ``size`` documents, those with the smallest ``__draw``.

    Rows that repeat a document count once, so that they neither crowd out
    others nor cost the driver anything.
    """
    def view(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        seen: set[int] = set()  # about as many as are drawn
        for batch in batches:
            new = []
            for d in batch.column(3).to_pylist():
                new.append(d not in seen)
                seen.add(d)
            batch = batch.filter(pa.array(new, pa.bool_()))
            for row, data, bounds in text_slices(batch.column(0)):
                style, sets = text_view(data, bounds)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([s.tobytes() for s in style], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary()),
                     *[batch.column(i).slice(row, len(sets)) for i in (1, 2, 3)]], ["style", "words", "meta", "good", "draw"])

    distinct = docs.agg(F.approx_count_distinct("__draw", 0.01)).first()[0]
    share = min(1.0, 1.05 * size / max(distinct, 1))  # a little more than needed, since the count is estimated
    drawn = docs.where(F.col("__draw") < int(share * (1 << 53)))
    rows = (drawn.select(*columns, "__good", "__draw").mapInArrow(view, "style binary, words binary, meta array<long>, good double, draw long")
            .dropDuplicates(["draw"]).orderBy("draw").limit(size).toArrow())
    style = np.array([np.frombuffer(b, float) for b in rows["style"].to_pylist()]).reshape(rows.num_rows, 5)
    sets = [np.frombuffer(b, np.uint32) for b in rows["words"].to_pylist()]
    meta = np.array(rows["meta"].to_pylist(), np.int64).reshape(rows.num_rows, width)
    return style, sets, meta, rows["good"].to_numpy()


def train(docs: DataFrame, labels: DataFrame, good: str, id_column: str = "doc_id", text_column: str = "text",
          metadata: tuple[str, ...] = ("source", "lang", "n_chars"), sample: int = SAMPLE) -> QualityModel | None:
    """Fit both views by co-training on at most ``sample`` labelled and ``sample`` unlabelled documents.

    ``good`` is an SQL condition over ``labels``; where it is NULL the document
    counts as unlabelled.  Without labelled documents of both kinds there is
    nothing to learn, and the result is None.
    """
    labels = labels.select(F.col(id_column), F.expr(good).cast("double").alias("__good")).where("__good is not null").dropDuplicates([id_column])
    columns = _view(docs, text_column, metadata)
    docs = docs.drop("__good").withColumn("__draw", F.shiftrightunsigned(F.xxhash64(id_column, *columns), 11))
    style, sets, meta, y = _sample(docs.join(labels, id_column), columns, len(metadata), sample)
    if len(set(y.tolist())) < 2:
        return None
    rest = _sample(docs.join(labels, id_column, "left_anti").withColumn("__good", F.lit(None).cast("double")), columns, len(metadata), sample)

    fold = np.random.default_rng(5).permutation(len(y)) % 4 == 0  # kept apart to calibrate
    learn = np.flatnonzero(~fold)
    own = [sets[i] for i in learn]
    told: dict[str, tuple[np.ndarray, np.ndarray]] = {v: (np.zeros(0, np.int64), np.zeros(0)) for v in ("text", "metadata")}
    for _ in range(ROUNDS):
        (a, ya), (b, yb) = told["text"], told["metadata"]
        by_text = TextModel.fit(np.r_[style[learn], rest[0][a]], own + [rest[1][i] for i in a], np.r_[y[learn], ya], np.r_[np.ones(len(learn)), np.full(len(a), 0.3)])
        by_meta = MetadataModel.fit(np.r_[meta[learn], rest[2][b]], np.r_[y[learn], yb], np.r_[np.ones(len(learn)), np.full(len(b), 0.3)])
        held = [sets[i] for i in np.flatnonzero(fold)]
        scores = {"text": (by_text.score(style[fold], held), by_text.score(rest[0], rest[1])), "metadata": (by_meta.score(meta[fold]), by_meta.score(rest[2]))}
        for view, other in (("text", "metadata"), ("metadata", "text")):
            seen, unseen = scores[view]
            p = 1 / (1 + np.exp(-np.clip(_linear(unseen[:, None], logistic(seen[:, None], y[fold], np.ones(fold.sum()))), -30, 30)))
            sure = np.flatnonzero((p >= CONFIDENT) | (p <= 1 - CONFIDENT))
            told[other] = (sure, (p[sure] > 0.5).astype(float))
    both = np.c_[scores["text"][0], scores["metadata"][0]]
    return QualityModel(by_text, by_meta, logistic(both, y[fold], np.ones(fold.sum())))


def score(docs: DataFrame, model: QualityModel | None, text_column: str = "text", metadata: tuple[str, ...] = ("source", "lang", "n_chars"),
          keep: tuple[str, ...] = ("doc_id",), least: float = 0.5) -> DataFrame:
    """``score`` (probability of being good) and ``kept`` (at least ``least``) of every document, beside the columns ``keep``.

    NULL and empty texts are judged by their metadata and the lack of words;
    repeated rows each get the same score.  Without a model every document
    scores 0.5.
    """
    if model is None:
        return docs.select(*keep, F.lit(0.5).alias("score"), F.lit(0.5 >= least).alias("kept"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the training sample
    schema = T.StructType([*[docs.schema[c] for c in keep], T.StructField("score", T.DoubleType()), T.StructField("kept", T.BooleanType())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        for batch in batches:
            meta = np.array(batch.column(len(keep) + 1).to_pylist(), np.int64).reshape(batch.num_rows, -1)
            for row, data, bounds in text_slices(batch.column(len(keep))):
                n = len(bounds) - 1
                p = shared.value.probability(*text_view(data, bounds), meta[row: row + n])
                yield pa.RecordBatch.from_arrays([*[batch.column(i).slice(row, n) for i in range(len(keep))], pa.array(p), pa.array(p >= least)], schema.names)

    return docs.select(*keep, *_view(docs, text_column, metadata)).mapInArrow(judge, schema)
