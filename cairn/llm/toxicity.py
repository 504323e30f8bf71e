"""Toxicity scores from confirmed toxic examples and unlabelled text.

Reviewers confirm toxic texts; nobody confirms that the remaining ones are clean. The
classifiers are therefore trained by non-negative positive-unlabelled learning (Kiryo et
al., 2017): the loss on negatives is estimated as the loss on unlabelled texts minus the
part that toxic texts among them cause, at the known share ``prior`` of toxic texts, and
is never allowed to fall below zero.

Features are the distinct words of a text and their first 4, 5 and 6 bytes, which covers
inflected and compound forms. Spark counts them over the whole training sample and keeps
the telling ones. Several small numpy classifiers are trained side by side, each on its
own part of the unlabelled sample, and their weights are averaged. The
unlabelled side is drawn from all texts, confirmed ones included, as the estimate asks.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.words import pieces, small_batches, texts_of
from cairn.session import ship_package

STEMS = (4, 5, 6)
BIAS = -1  # in place of a feature's hash
_SEPARATORS = bytes(range(0x30)) + bytes(range(0x3A, 0x61)) + bytes(range(0x7B, 0x80))
_BLANKED = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


@dataclass(frozen=True)
class ToxicityModel:
    """Averaged weights of the classifiers, one for each selected feature."""

    bias: float
    weights: dict[int, float] = field(default_factory=dict)

    def score(self, text: bytes | None) -> float:
        """Estimated probability that a text is toxic."""
        found = features(text) & self.weights.keys()
        total = self.bias + sum(self.weights[f] for f in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(total, -60, 60))))


def features(text: bytes | None) -> set[int]:
    """32-bit hashes of the distinct words (ending in a blank) and word beginnings; none for NULL."""
    words = set(text.lower().translate(_BLANKED).split()) if text else set()
    found = {w + b" " for w in words}
    for n in STEMS:
        found.update({w[:n] for w in words if len(w) >= n})
    return set(map(zlib.crc32, found))


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every few MB of text, how many confirmed and how many other texts hold each feature."""
    for batch in pieces(batches):
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        found = [np.fromiter(features(t), np.int64) for t in texts_of(batch, "text")]
        keys, inverse = np.unique(np.concatenate([np.empty(0, np.int64), *found]), return_inverse=True)
        marks = np.repeat(toxic, [len(f) for f in found])
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys), *(pa.array(np.bincount(inverse[marks == side], minlength=len(keys)).astype(np.int64))
                               for side in (True, False))], ["feature", "in_toxic", "in_others"])


def select_features(counts: DataFrame, n: int, m: int, size: int) -> list[int]:
    """The features clearly commoner in the ``n`` confirmed texts than in ``m`` others, highest likelihood ratio first.

    ``counts`` has (feature, in_toxic, in_others), in parts that add up.
    """
    a, b = F.col("a"), F.col("b")
    p, q, r = a / n, b / (m + 1), (a + b) / (n + m + 1)
    gain = a * F.log(p / r) + b * F.log(q / r)
    gain += (n - a) * F.log(F.greatest(1 - p, F.lit(1e-9)) / (1 - r))
    gain += (m + 0.5 - b) * F.log(F.greatest(1 - q, F.lit(1e-9)) / (1 - r))
    best = counts.groupBy("feature").agg(F.sum("in_toxic").alias("a"), (F.sum("in_others") + 0.5).alias("b")).where(
        (a >= (2 if n < 20 else 3)) & (p > 2 * q)).orderBy(F.desc(F.round(gain, 6)), "feature").limit(size)
    return [r.feature for r in best.select("feature").collect()]


def _row_maker(selected: list[int]) -> Callable:
    """Texts as the places that their features have among the selected ones."""
    place = {f: i for i, f in enumerate(selected)}

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = [sorted(place[f] for f in features(t) & place.keys()) for t in texts_of(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), batch.column("part"), pa.array(found, pa.list_(pa.int32()))],
                                             ["toxic", "part", "places"])

    return make


class _Examples:
    """Texts as rows of a sparse 0/1 matrix, with a last column of ones."""

    def __init__(self, rows: list, width: int):
        self.count, self.width = len(rows), width
        self.row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.column = np.concatenate([np.empty(0, np.int64), *rows]).astype(np.int64)

    def times(self, w: np.ndarray) -> np.ndarray:
        return w[-1] + np.bincount(self.row, w[self.column], self.count)

    def mean_by_column(self, values: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(self.column, values[self.row], self.width), values.sum()) / self.count


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit_classifier(positive: list, unlabelled: list, width: int, prior: float, steps: int = 400,
                   rate: float = 0.05, ridge: float = 0.2) -> np.ndarray:
    """Weights and, last, the bias of a logistic classifier under the non-negative PU risk.

    Every example lists the places (below ``width``) of its features.
    """
    pos, unl = _Examples(positive, width), _Examples(unlabelled, width)
    w, m, v = np.zeros(width + 1), 0.0, 0.0
    w[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        on_pos, on_unl = pos.times(w), unl.times(w)
        p_pos, p_unl = _sigmoid(on_pos), _sigmoid(on_unl)
        negative_risk = np.logaddexp(0, on_unl).mean() - prior * np.logaddexp(0, on_pos).mean()
        negative_grad = unl.mean_by_column(p_unl) - prior * pos.mean_by_column(p_pos)
        if negative_risk >= 0:
            grad = negative_grad + prior * pos.mean_by_column(p_pos - 1)
        else:
            grad = -negative_grad
        grad = grad + ridge / pos.count * np.append(w[:-1], 0)
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        w = w - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w


def train_toxicity(docs: DataFrame, confirmed: DataFrame, prior: float, classifiers: int = 4,
                   max_examples: int = 16_000, n_features: int = 400, seed: int = 17) -> ToxicityModel:
    """Trains on the texts of ``docs`` (doc_id, text), of which ``confirmed`` (doc_id) are known to be toxic.

    Each classifier sees at most ``max_examples`` confirmed texts, and about as many others
    drawn from all texts as its unlabelled side. Tasks hold these texts only as short lists
    of selected features. The draw depends on the ids and the seed alone. ``prior`` is the
    share of toxic texts. Without confirmed texts every text scores ``prior``.
    """
    ship_package(docs.sparkSession)
    small_batches(docs.sparkSession)
    prior = min(max(prior, 1e-4), 0.9)
    base = float(np.log(prior / (1 - prior)))
    draw = F.xxhash64(F.lit(seed), "doc_id")
    chosen = confirmed.select("doc_id").where("doc_id IS NOT NULL").distinct().orderBy(draw, "doc_id").limit(max_examples)
    share = min(1.0, max_examples * classifiers / max(1, docs.count()))
    texts = docs.select("doc_id", "text")
    # At most max_examples ids are broadcast.
    positive = texts.join(F.broadcast(chosen), "doc_id").select(F.lit(True).alias("toxic"), F.lit(None).cast("int").alias("part"), "text")
    unlabelled = texts.where(F.pmod(draw, F.lit(1_000_003)) < share * 1_000_003).select(
        F.lit(False).alias("toxic"), F.pmod(F.shiftright(draw, 24), F.lit(classifiers)).cast("int").alias("part"), "text")
    drawn = positive.unionByName(unlabelled)
    sizes = {r.toxic: r["count"] for r in drawn.groupBy("toxic").count().collect()}
    if not sizes.get(True):
        return ToxicityModel(base)
    counts = drawn.mapInArrow(_feature_counts, "feature long, in_toxic long, in_others long")
    selected = select_features(counts, sizes[True], sizes.get(False, 0), n_features)
    every = F.explode(F.when(F.col("toxic"), F.sequence(F.lit(0), F.lit(classifiers - 1))).otherwise(
        F.array("part"))).alias("member")

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        positive, unlabelled = list(frame.places[frame.toxic]), list(frame.places[~frame.toxic])
        w = fit_classifier(positive, unlabelled or [[]], len(selected), prior)
        return pd.DataFrame({"feature": [*selected, BIAS], "weight": w})

    learned = drawn.mapInArrow(_row_maker(selected), "toxic boolean, part int, places array<int>").select(
        every, "toxic", "places").groupBy("member").applyInPandas(fit, "feature long, weight double")
    weights: dict[int, float] = {}
    for r in sorted(learned.collect()):
        weights[r.feature] = weights.get(r.feature, 0.0) + r.weight / classifiers
    return ToxicityModel(weights.pop(BIAS), weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """Adds the toxicity score of ``text`` to every row; NULL and empty texts get the base score.

    An existing column of that name is replaced.
    """
    ship_package(docs.sparkSession)
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return docs.withColumn(column, scores(F.col("text").cast("binary")))
