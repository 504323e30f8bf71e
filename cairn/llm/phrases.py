"""Collocations: phrases that occur more often than their parts suggest.

A phrase can't occur more often than its parts, so most runs of words are ruled out before any
text is shuffled. Spark adds up the occurrences of short codes of runs, first those of one and
two words, then those of longer runs that consist of frequent pairs. The frequent codes are kept
in a filter of fixed size. Different runs may share a code or a place in the filter, which lets a
few rare ones through; the last step counts the remaining runs by their words.

Every step reads the texts in blocks, each of which counts its own runs before it passes them on.
No occurrence is stored, and a place in a text costs at most one small row for each length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.storage import Workspace
from cairn.llm.words import batches_of, joined, mixed, pieces, texts_of, word_hashes
from cairn.session import ship_package

BLOCK_BYTES = 4 << 20
FILTER_BITS = 1 << 26
HELD_PHRASES = 300_000
TASKS_PER_CORE = 2  # of the step that spells phrases

_CUT = b"\xff"  # occurs in no UTF-8 text
_CUTS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", _CUT * 10)
_CUT_HASH = word_hashes([_CUT])[0]
_BITMAP_BYTES = 4096  # of one bucket of Spark's bitmap functions
_SALTS = 64


class _Block:
    """The words of some texts, with a cut between pieces and after each text."""

    def __init__(self, batch: pa.RecordBatch):
        self.langs = batch.column("lang").to_pylist()
        self.words, sizes = [], []
        for text in texts_of(batch, "text"):
            before = len(self.words)
            self.words += (text or b"").lower().translate(_CUTS).replace(_CUT, b" \xff ").split()
            self.words.append(_CUT)
            sizes.append(len(self.words) - before)
        self.text_at = np.repeat(np.arange(len(sizes)), sizes)

    def runs(self, max_words: int, known: np.ndarray | None = None, tested: int = 0) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For 1, 2, ... words: the hash of the run that begins at each place, and whether it may be frequent.

        Runs of up to ``tested`` words must be in the filter ``known``, and so must all parts of a longer one.
        """
        hashes = word_hashes(self.words)
        possible = hashes != _CUT_HASH
        run = np.array([xxhash.xxh3_64_intdigest(lang) for lang in self.langs], np.uint64)[self.text_at]
        for length in range(1, max_words + 1):
            if length > 1:
                possible = possible[:-1] & possible[1:]
            run = mixed(run[:len(possible)] * np.uint64(0x9E3779B97F4A7C15) + hashes[length - 1:])
            if length <= tested:
                slot = _codes(run) % np.uint32(8 * len(known))
                possible = possible & (known[slot >> 3] >> (slot & 7) & 1).astype(bool)
            yield length, run, possible


def _codes(runs: np.ndarray) -> np.ndarray:
    return (runs >> np.uint64(32)).astype(np.uint32)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    return map(_Block, pieces(joined(batches, BLOCK_BYTES), BLOCK_BYTES))


def _coded(batches: Iterator[pa.RecordBatch], shortest: int, longest: int, known: Broadcast | None) -> Iterator[pa.RecordBatch]:
    """(code, times) of the runs in each block whose shorter parts are known."""
    for block in _blocks(batches):
        runs = block.runs(longest, known and known.value, shortest - 1)
        codes, times = np.unique(np.concatenate([_codes(run[possible]) for length, run, possible in runs if length >= shortest]),
                                 return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int32)), pa.array(times.astype(np.int32))], ["code", "times"])


def _spelled(batches: Iterator[pa.RecordBatch], max_words: int, known: Broadcast, most: int) -> Iterator[pa.RecordBatch]:
    """(lang, phrase, times) of the known runs, added up until ``most`` phrases are held; the empty phrase occurs at every word."""
    held = defaultdict(lambda: defaultdict(int))
    for block in _blocks(batches):
        words, langs = block.words, block.langs
        is_word = np.fromiter((word != _CUT for word in words), bool, len(words))
        for text, n in enumerate(np.bincount(block.text_at[is_word], minlength=len(langs)).tolist()):
            if n:
                held[langs[text]][b""] += n
        for length, run, possible in block.runs(max_words, known.value, max_words):
            at = np.flatnonzero(possible)
            _, first, times = np.unique(run[at], return_index=True, return_counts=True)
            first = at[first]
            for text, i, n in zip(block.text_at[first].tolist(), first.tolist(), times.tolist()):
                held[langs[text]][b" ".join(words[i:i + length])] += n
        if sum(map(len, held.values())) >= most:
            yield _counts(held)
            held.clear()
    yield _counts(held)


def _counts(held: dict[str, dict[bytes, int]]) -> pa.RecordBatch:
    langs = pa.array([lang for lang, phrases in held.items() for _ in phrases], pa.string())
    phrases = pa.array([phrase for phrases in held.values() for phrase in phrases], pa.binary()).cast(pa.string())
    times = pa.array([n for phrases in held.values() for n in phrases.values()], pa.int64())
    return pa.RecordBatch.from_arrays([langs, phrases, times], ["lang", "phrase", "times"])


def _filter(runs: DataFrame, min_count: int) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` with the codes that occur at least ``min_count`` times."""
    slot = F.pmod(F.col("code").cast("long"), F.lit(FILTER_BITS)) + 1  # Spark's buckets begin at 1
    frequent = runs.groupBy("code").agg(F.sum("times").alias("times")).where(F.col("times") >= min_count)
    buckets = frequent.select(F.bitmap_bucket_number(slot).alias("bucket"), F.bitmap_bit_position(slot).alias("bit")).repartition(
        "bucket").groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))
    bitmap = np.zeros((FILTER_BITS // 8 // _BITMAP_BYTES, _BITMAP_BYTES), np.uint8)
    for bucket, bits in buckets.toLocalIterator():
        bitmap[bucket - 1] = np.frombuffer(bits, np.uint8)
    return bitmap.reshape(-1)


def _phrase_counts(texts: DataFrame, max_words: int, known: Broadcast) -> DataFrame:
    """(lang, phrase, times) of the known runs, to be added up.

    Nearly every task meets nearly every frequent phrase and passes it on. A few long tasks thus
    pass on far fewer rows than many short ones.
    """
    few = texts.coalesce(TASKS_PER_CORE * texts.sparkSession.sparkContext.defaultParallelism)
    return few.mapInArrow(partial(_spelled, max_words=max_words, known=known, most=HELD_PHRASES),
                          "lang string, phrase string, times long")


def frequent_phrases(docs: DataFrame, min_count: int = 100, max_words: int = 5) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, a), all phrases of ``docs`` (text, lang) with a >= ``min_count`` occurrences, and (lang, n), each language's words."""
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    with batches_of(spark, 1_000):
        known, shared = np.zeros(FILTER_BITS // 8, np.uint8), None
        for shortest, longest in ((1, min(2, max_words)), (3, max_words)):
            if shortest <= longest:
                coded = partial(_coded, shortest=shortest, longest=longest, known=shared)
                known = known | _filter(texts.mapInArrow(coded, "code int, times int"), min_count)
                shared = spark.sparkContext.broadcast(known)
        counts = Workspace(spark, "phrases").store(_phrase_counts(texts, max_words, shared).groupBy("lang", "phrase").agg(F.sum("times").alias("a")).where(
            (F.col("a") >= min_count) | (F.col("phrase") == "")))
    return counts.where("phrase != ''"), counts.where("phrase = ''").select("lang", F.col("a").alias("n"))


def _cuts(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, a, size, k, left, right, l, r): each phrase cut after its first k words, with the occurrences of both parts."""
    cuts = phrases.withColumn("words", F.split("phrase", " ")).where("size(words) > 1").select(
        "lang", "phrase", "a", F.size("words").alias("size"), F.expr("""inline(transform(sequence(1, size(words) - 1), k -> struct(
            k, array_join(slice(words, 1, k), ' ') AS left, array_join(slice(words, k + 1, size(words)), ' ') AS right)))"""))
    for part, times in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(part), F.col("a").alias(times)), ["lang", part])
    return cuts


def strongest_phrases(docs: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2_000) -> DataFrame:
    """The ``top`` phrases of two or more words in each language of ``docs`` (text, lang), by their weakest cut.

    Texts are split at ``.,;:!?`` and line ends; case of A-Z doesn't matter; a NULL language is
    ``und`` and a NULL text empty. A cut into two parts with l and r occurrences scores
    floor(1000 * a * n / (l * r)), a being the phrase's occurrences and n the language's words. A
    phrase that occurs only inside a longer one is left out. Ties: more occurrences first, then by
    phrase. Repeated rows count each time. Columns: lang, rank, phrase, a, l, r, n, score.
    """
    phrases, sizes = frequent_phrases(docs, min_count, max_words)
    cuts = Workspace(docs.sparkSession, "phrase_cuts").store(_cuts(phrases))
    inside = cuts.select("lang", F.explode(F.array(
        F.when((F.col("k") == 1) & (F.col("r") == F.col("a")), F.col("right")),
        F.when((F.col("k") == F.col("size") - 1) & (F.col("l") == F.col("a")), F.col("left")))).alias("phrase")).where(
        "phrase IS NOT NULL").distinct()
    score = F.expr("""(1000BD * CAST(a AS decimal(17, 0)) * CAST(n AS decimal(17, 0)))
                      div (CAST(l AS decimal(18, 0)) * CAST(r AS decimal(18, 0)))""")
    weakest = cuts.join(F.broadcast(sizes), "lang").groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    scored = weakest.join(inside, ["lang", "phrase"], "left_anti").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # Ranked in parts first, so that no task meets all phrases of a language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(_SALTS))
    best = scored.withColumn("part", part).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(
        F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
