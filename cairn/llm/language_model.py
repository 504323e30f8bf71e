"""Log probabilities of texts under a hidden Markov model of words.

A text is a run of words and one end token. Every token belongs to a class: short words to
one of their own, longer ones to that of their ending. A hidden Markov model generates the
classes, and each class its words by their counts in the corpus plus one, with one more
count for all unknown words. This covers any vocabulary with a model of fixed size.

Training is Baum-Welch over whole texts: tasks compute the expected counts of their part of
the corpus, and Spark adds them up by slices. A few passes over a small sample only find the starting
point; the passes that make the model, and all word counts, cover every training text.
Scores come from the scaled forward recursion over whole texts, so they are exact.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from cairn.llm.storage import Workspace
from cairn.llm.words import blank_words, pieces, texts_of, word_hashes
from cairn.session import ship_package

CLASSES = 1 << 14
SLICE = 1 << 13
END = b"\n"  # no word holds a line break
MAX_FREQUENT = 400_000  # words whose counts every task holds: 6 MB; the others are joined
START_TOKENS = 400_000
START_RUN = 64


@dataclass(frozen=True)
class WordModel:
    """``first``: states (K); ``move``: state to state (K, K); ``emit``: class by state (CLASSES, K)."""

    first: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def word_class(word: bytes) -> int:
    """Words of up to four bytes stand for themselves, longer ones for their last three."""
    return zlib.crc32(word if len(word) <= 4 else b"-" + word[-3:]) % CLASSES


class _Encoded:
    """The tokens of many texts as numbers of their distinct words."""

    def __init__(self, texts: Iterator[bytes | None]):
        index: dict[bytes, int] = {}
        parts, self.lengths = [], []
        for text in texts:
            words = blank_words(text)
            words.append(END)
            parts.append(np.fromiter((index.setdefault(w, len(index)) for w in words), np.int32, len(words)))
            self.lengths.append(len(words))
        self.tokens = np.concatenate(parts) if parts else np.empty(0, np.int32)
        self.hashes = word_hashes(list(index))
        self.classes = np.fromiter(map(word_class, index), np.int32, len(index))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, 16 << 20):
        counts: Counter = Counter()
        for text in texts_of(batch, "text"):
            counts.update(blank_words(text))
            counts[END] += 1
        words = list(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(word_hashes(words).view(np.int64)), pa.array(list(map(word_class, words)), pa.int32()),
             pa.array(list(counts.values()), pa.int64())], ["word", "class", "n"])


def _by_length(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs from the longest to the shortest, and how many of them reach each place."""
    order = np.argsort(-lengths, kind="stable")
    return order, np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")


def _expected(model: WordModel, before: np.ndarray, number: np.ndarray) -> np.ndarray:
    """States expected at the first place of each stretch."""
    return np.where((number == 0)[:, None], model.first, before @ model.move)


def _carried(model: WordModel, classes: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
             number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each stretch takes over: the states before its first place (0 if it begins a run), and weights of its last ones.

    ``number`` counts the stretches of a run from 0. Each stretch becomes one matrix from its
    first states to its last, all of them at once; the runs then only go from stretch to stretch.
    """
    states = len(model.first)
    before = np.zeros((len(sizes), states))
    weights = np.ones((len(sizes), states))
    last = np.append(number[1:] == 0, True)
    long = np.flatnonzero(~(last & (number == 0)))
    if not len(long):
        return before, weights
    order, running = _by_length(sizes[long])
    begin = starts[long][order]
    across = np.tile(np.eye(states), (len(long), 1, 1))
    for t, rows in enumerate(running):
        at = across[:rows]
        if t:
            at = (at.reshape(-1, states) @ model.move).reshape(at.shape)
        seen = model.emit[classes[begin[:rows] + t]]
        at = at * (seen / seen.max(1, keepdims=True))[:, None]
        across[:rows] = at if t % 8 else at / at.max((1, 2), keepdims=True)
    place = np.empty(len(sizes), np.int64)
    place[long[order]] = np.arange(len(long))
    by_number = np.argsort(number, kind="stable")
    cuts = np.searchsorted(number[by_number], np.arange(1, number.max() + 2))
    steps = [by_number[i:j] for i, j in zip(cuts, cuts[1:])]  # second stretches, third ones, ...
    for now in steps:
        at = np.einsum("rk,rkl->rl", _expected(model, before[now - 1], number[now - 1]), across[place[now - 1]])
        before[now] = at / at.sum(1, keepdims=True)
    for now in reversed(steps):
        behind = np.einsum("rkl,rl->rk", across[place[now]], weights[now]) @ model.move.T
        weights[now - 1] = behind / behind.sum(1, keepdims=True)
    return before, weights


def expected_counts(model: WordModel, classes: np.ndarray, lengths: np.ndarray,
                    stretch: int = 256, block: int = 500) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts (first, move, emit) of the whole runs that ``classes`` holds one after another.

    Runs are worked on in stretches, ``block`` of them at a time, which take over the states
    of their neighbours. So long runs need little memory and time, and the counts are the
    same for every ``stretch``.
    """
    parts = -(-lengths // stretch)
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(np.cumsum(lengths) - lengths, parts) + number * stretch
    sizes = np.minimum(stretch, np.repeat(lengths, parts) - number * stretch)
    before, weights = _carried(model, classes, starts, sizes, number)
    states = len(model.first)
    first, move, emit = np.zeros(states), np.zeros((states, states)), np.zeros((len(model.emit), states))
    order, _ = _by_length(sizes)
    for now in (order[i : i + block] for i in range(0, len(order), block)):
        _, running = _by_length(sizes[now])
        ats, seens, scales, met = [], [], [], []
        for t, rows in enumerate(running):
            met.append(classes[starts[now[:rows]] + t])
            seens.append(model.emit[met[-1]])
            at = (ats[-1][:rows] @ model.move if t else _expected(model, before[now], number[now])) * seens[-1]
            scales.append(at.sum(1, keepdims=True))
            ats.append(at / scales[-1])
        back = np.empty((0, states))
        for t in range(len(running) - 1, -1, -1):
            ending = weights[now[len(back) : running[t]]]
            ending = ending / (ending * ats[t][len(back) :]).sum(1, keepdims=True)
            back = np.concatenate([back, ending])
            ahead = seens[t] * back / scales[t]
            ats[t] = ats[t] * back
            if t:
                move += (ats[t - 1][: len(back)]).T @ ahead
                back = ahead @ model.move.T
        move += before[now].T @ ahead  # from the stretches before these
        first += ats[0][number[now] == 0].sum(0)
        share, found = np.concatenate(ats), np.concatenate(met)
        for k in range(states):
            emit[:, k] += np.bincount(found, share[:, k], len(emit))
    return first, move * model.move, emit


def updated(counts: tuple[np.ndarray, np.ndarray, np.ndarray], usual: np.ndarray) -> WordModel:
    """The model of these counts; ``usual`` (class shares of the corpus) smooths what states emit."""
    first, move, emit = counts
    emit = emit + 20 * usual[:, None]
    move = move + 1
    first = first + 1
    return WordModel(first / first.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))


def _expectation(shared) -> Callable:
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        total = None
        for batch in pieces(batches, 2 << 20, "classes"):
            texts = [np.frombuffer(x, np.uint16) for x in texts_of(batch, "classes")]
            counts = expected_counts(model, np.concatenate(texts), np.array([len(x) for x in texts]))
            total = counts if total is None else tuple(a + b for a, b in zip(total, counts))
        if total is not None:
            flat = np.concatenate([x.ravel() for x in total])
            parts = [flat[i : i + SLICE].tobytes() for i in range(0, len(flat), SLICE)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts)], ["slice", "counts"])

    return expect


def _added(frame: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(x, np.float64) for x in frame.counts)
    return pd.DataFrame({"slice": frame.slice.iloc[:1], "counts": [total.tobytes()]})


def starting_model(tokens: np.ndarray, usual: np.ndarray, states: int, steps: int = 25) -> WordModel:
    """A model fitted to a short stream of classes, from a random start.

    The stream is cut into short runs, so that few steps go through all of them. Training
    on the whole texts replaces all that this model says.
    """
    lengths = np.full(-(-len(tokens) // START_RUN), START_RUN)
    lengths[-1:] -= lengths.sum() - len(tokens)
    rng = np.random.default_rng(3)
    emit = (usual[:, None] + 1e-9) * rng.uniform(0.5, 1.5, (len(usual), states))
    move = np.eye(states) * 4 + 1
    model = WordModel(np.full(states, 1 / states), move / move.sum(1, keepdims=True), emit / emit.sum(0))
    for _ in range(steps if len(tokens) else 0):
        model = updated(expected_counts(model, tokens, lengths), usual)
    return model


def train_model(classes: DataFrame, usual: np.ndarray, states: int = 8, passes: int = 2) -> WordModel:
    """Baum-Welch over all ``classes`` (one binary stream of 16-bit classes for each whole text)."""
    spark = classes.sparkSession
    sample, size = [], 0
    for row in classes.select("classes").limit(4000).toLocalIterator():
        sample.append(row.classes)
        size += len(row.classes) // 2
        if size >= START_TOKENS:
            break
    model = starting_model(np.frombuffer(b"".join(sample), np.uint16)[:START_TOKENS], usual, states)
    for _ in range(passes):
        shared = spark.sparkContext.broadcast(model)
        sums = classes.select("classes").mapInArrow(_expectation(shared), "slice int, counts binary").groupBy(
            "slice").applyInPandas(_added, "slice int, counts binary").collect()
        if not sums:
            break
        flat = np.concatenate([np.frombuffer(r.counts, np.float64) for r in sorted(sums, key=lambda r: r.slice)])
        cut = states + states**2
        model = updated((flat[:states], flat[states:cut].reshape(states, -1), flat[cut:].reshape(CLASSES, -1)), usual)
    return model


def log_likelihoods(model: WordModel, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Log10 probability of each of the runs that ``classes`` holds one after another."""
    order, running = _by_length(lengths)
    starts = (np.cumsum(lengths) - lengths)[order]
    out = np.zeros(len(lengths))
    at = np.broadcast_to(model.first, (len(lengths), len(model.first)))
    for t, rows in enumerate(running):
        at = at[:rows]
        at = (at @ model.move if t else at) * model.emit[classes[starts[:rows] + t]]
        scale = at.sum(1)
        out[:rows] += np.log10(scale)
        at = at / scale[:, None]
    result = np.empty(len(lengths))
    result[order] = out
    return result


def _scorer(shared) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, class_log, known, known_log = shared.value
        for batch in pieces(batches, 16 << 20):
            data = _Encoded(texts_of(batch, "text"))
            place = np.minimum(np.searchsorted(known, data.hashes), max(0, len(known) - 1))
            frequent = known[place] == data.hashes if len(known) else np.zeros(len(data.hashes), bool)
            value = np.where(frequent, known_log[place] if len(known) else 0.0, 0.0)
            lengths = np.array(data.lengths, np.int64)
            classes = data.classes[data.tokens]
            chain = log_likelihoods(model, classes, lengths)
            words, times, counted, logs, norms = [], [], [], [], []
            at = 0
            for n in data.lengths:
                tokens = data.tokens[at : at + n]
                often = frequent[tokens]
                rare, count = np.unique(data.hashes[tokens[~often]], return_counts=True)
                words.append(rare.view(np.int64))
                times.append(count)
                counted.append(int(often.sum()))
                logs.append(float(value[tokens].sum()))
                norms.append(float(class_log[classes[at : at + n]].sum()))
                at += n
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(data.lengths, pa.int64()), pa.array(counted, pa.int64()),
                 pa.array(logs, pa.float64()), pa.array(chain - np.array(norms)), pa.array(words, pa.list_(pa.int64())),
                 pa.array(times, pa.list_(pa.int64()))],
                ["doc_id", "held_out", "n_tokens", "n_frequent", "log_frequent", "chain", "words", "times"])

    return score


def _class_streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, 16 << 20):
        data = _Encoded(texts_of(batch, "text"))
        classes = data.classes[data.tokens].astype(np.uint16)
        ends = np.cumsum(data.lengths)
        yield pa.RecordBatch.from_arrays(
            [pa.array([classes[e - n : e].tobytes() for e, n in zip(ends, data.lengths)], pa.binary())], ["classes"])


def score_texts(docs: DataFrame, training: Column, states: int = 8) -> DataFrame:
    """Log10 probabilities of every row of ``docs`` (doc_id, held_out, text), learned where ``training`` holds.

    ``score`` is that of the hidden Markov model. ``base_score`` is that of single words,
    each with its count plus one. A NULL text is empty: it has only its end token. Without
    training texts all words are unknown. Every row is kept, repeated ones included.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = Workspace(spark, "language-model")
    learned = docs.where(training).select("text")
    counts = work.store(learned.mapInArrow(_count_words, "word long, class int, n long").groupBy("word", "class").agg(
        F.sum("n").alias("n")))
    usual, tokens, distinct = np.ones(CLASSES), 0, 0
    for r in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():  # CLASSES rows at most
        usual[r["class"]] += r.n + r.v
        tokens, distinct = tokens + r.n, distinct + r.v
    streams = work.store(learned.mapInArrow(_class_streams, "classes binary"))
    model = train_model(streams, usual / usual.sum(), states)

    frequent = counts.where("n > 1").orderBy(F.desc("n"), "word").limit(MAX_FREQUENT).select("word", "n").toPandas()
    known = frequent.word.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(known)
    shared = spark.sparkContext.broadcast(
        (model, np.log10(usual), known[order], np.log10(frequent.n.to_numpy(np.float64)[order] + 1)))
    rows = work.store(
        docs.select("doc_id", "held_out", "text").mapInArrow(_scorer(shared), docs.select("doc_id", "held_out").schema.add(
            "n_tokens", "long").add("n_frequent", "long").add("log_frequent", "double").add("chain", "double").add(
            "words", ArrayType(LongType())).add("times", ArrayType(LongType()))).withColumn("row", F.monotonically_increasing_id()))
    work.drop(streams)
    rare = rows.select("row", F.explode(F.arrays_zip("words", "times")).alias("x")).select("row", "x.words", "x.times")
    looked_up = rare.join(counts, rare.words == counts.word).groupBy("row").agg(
        F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("log_rare"))
    logs = F.col("log_frequent") + F.coalesce("log_rare", F.lit(0.0))
    base = logs - F.col("n_tokens") * F.lit(float(np.log10(tokens + distinct + 1)))
    return rows.drop("words", "times").join(looked_up, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), (F.col("chain") + logs).alias("score"))
