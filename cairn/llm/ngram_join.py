"""Links between documents whose sets of word n-grams are similar (exact Jaccard join).

Two documents link when their n-gram sets overlap by at least ``percent`` of their union.
The join works on groups of similar documents instead of single ones:

1. *Sets.* Documents with equal n-gram sets are one text from here on.
2. *Prefixes.* All n-grams share one order: common ones last, the others by hash. Of a set
   of n, only the first n - ceil(n * percent / 100) + 1 are looked at, because two linked
   sets must share one of these. The order changes the amount of work, never the result.
3. *Groups.* Each text is compared with the texts it shares most of its prefix with.
   Verified links form the groups, so that thousands of near copies become one.
4. *Matrix.* A row of the matrix is an n-gram with the groups that hold it. Texts meet the groups
   with which they share one early enough; all they share then bounds how much any member can overlap.
5. *Opening.* Only groups whose bound suffices are opened: their members are bounded one by
   one, and what remains is verified on whole texts.

No step emits the pairs inside a group, and nothing but the common n-grams (a bounded
list) reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from cairn.llm.components import components
from cairn.llm.storage import Workspace
from cairn.llm.words import blank_words, pieces, shingles, small_batches, texts_of
from cairn.session import ship_package

MAX_COMMON = 200_000  # n-grams ordered last; 1.6 MB in every task
MAX_BROADCAST_PAIRS = 1_000_000  # 16 MB of ids; more pairs are joined by shuffling
_COMMON_BIT = np.uint64(1 << 62)


def _keys(text: bytes | None, width: int) -> np.ndarray:
    """Sorted 62-bit keys of the distinct n-grams of a text."""
    return np.unique(shingles(blank_words(text), width) >> np.uint64(2))


def _members(keys: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Which keys occur in the sorted array ``of``; its length hardly matters."""
    places = np.searchsorted(of, keys)
    found = places < len(of)
    found[found] = of[places[found]] == keys[found]
    return found


def _common_finder(width: int) -> Callable:
    """For every 8 MB of text, the n-grams found in two or more different texts, with their counts."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 8 << 20):
            sets = [_keys(t, width) for t in {*texts_of(batch, "text")}]
            keys, counts = np.unique(np.concatenate([*sets, np.empty(0, np.uint64)]), return_counts=True)
            often = counts > 1
            yield pa.RecordBatch.from_arrays([pa.array(keys[often].astype(np.int64)), pa.array(counts[often])], ["key", "n"])

    return find


def _prefix_maker(width: int, percent: int, common: np.ndarray) -> Callable:
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sizes, digests, prefixes = [], [], []
            for text in texts_of(batch, "text"):
                keys = _keys(text, width)
                n = len(keys)
                late = _members(keys, common)
                ordered = np.concatenate([keys[~late], keys[late] | _COMMON_BIT])
                sizes.append(n)
                digests.append(xxhash.xxh3_128_digest(keys.tobytes()))
                prefixes.append(ordered[: n + (-n * percent // 100) + 1 if n else 0].astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(prefixes, pa.list_(pa.int64()))], ["doc_id", "n", "digest", "prefix"])

    return make


def _needed(n_a: Column, n_b: Column, percent: int) -> Column:
    """Smallest overlap of two sets of these sizes that links them."""
    return F.ceil(percent * (n_a + n_b) / F.lit(100 + percent))


def _verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int, work: Workspace) -> DataFrame:
    """The pairs (a, b) of ids whose whole texts link."""
    pairs = work.store(pairs)
    small = F.broadcast if pairs.count() <= MAX_BROADCAST_PAIRS else (lambda df: df)
    first = texts.join(small(pairs), texts.doc_id == pairs.a).select("a", "b", F.col("text").alias("text_a"))
    targets = pairs.select(F.col("b").alias("doc_id")).distinct()
    second = texts.join(small(targets), "doc_id").select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))

    @F.pandas_udf("boolean")
    def linked(left: pd.Series, right: pd.Series) -> pd.Series:
        keys = lru_cache(maxsize=64)(lambda text: _keys(text, width))

        def holds(x: bytes, y: bytes) -> bool:
            a, b = keys(x), keys(y)
            both = len(np.intersect1d(a, b, assume_unique=True))
            return 100 * both >= percent * (len(a) + len(b) - both)

        return pd.Series([holds(x, y) for x, y in zip(left, right)], dtype=bool)

    found = first.join(second, "b").where(linked(F.col("text_a").cast("binary"), F.col("text_b").cast("binary")))
    links = work.store(found.select("a", "b"))
    work.drop(pairs)
    return links


def _postings(reps: DataFrame) -> DataFrame:
    """The n-grams that two or more texts of ``reps`` (rep, n, prefix) have in their prefixes, a row for each text.

    ``first`` is the text with fewest n-grams before this one. Common n-grams come late, so among near
    copies it is the one with the fewest changes, to which more of the others link than to any other.
    """
    same_key = Window.partitionBy("key")
    # Most n-grams stand in one text only, so just they and the texts' ids are shuffled to find the others.
    shared = reps.select("rep", F.posexplode("prefix").alias("place", "key")).select(
        "*", F.min(F.struct("place", "rep")).over(same_key)["rep"].alias("first"), F.max("rep").over(same_key).alias("last"),
        F.min("rep").over(same_key).alias("least")).where("least < last")
    sizes = reps.select("rep", "n", F.element_at("prefix", -1).alias("top"), F.size("prefix").cast("long").alias("len"))
    return shared.join(sizes, "rep").select("rep", "n", "top", "len", "place", "key", "first", "last")


def _leaders(postings: DataFrame) -> DataFrame:
    """For each text, at most two texts that come first or last at a third or more of its prefix."""
    best = Window.partitionBy("a").orderBy(F.desc("shared"), "b")
    met = postings.select(F.col("rep").alias("a"), "len", F.explode(F.array("first", "last")).alias("b")).where("a <> b")
    return met.groupBy("a", "b").agg(F.count("*").alias("shared"), F.first("len").alias("len")).where(
        "shared * 3 >= len").withColumn("place", F.row_number().over(best)).where("place <= 2").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _grouped(postings: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """The n-grams of each text with its group; ``reach`` / ``percent`` is the largest size of a text that can share this n-gram first."""
    rows = postings.join(groups, postings.rep == groups.node, "left").select(
        "key", "rep", "n", "top", "len", F.coalesce("component", "rep").alias("grp"),
        ((100 + percent) * (F.col("n") - F.col("place")) - percent * F.col("n")).alias("reach"))
    sizes = rows.select("grp", "rep", "n", "top").distinct().groupBy("grp").agg(
        F.count("*").alias("members"), F.min("n").alias("least_n"), F.max("n").alias("most_n"), F.min("top").alias("least_top"))
    return rows.join(sizes, "grp")


def _matrix(rows: DataFrame) -> DataFrame:
    """Each n-gram with the groups that hold it."""
    return rows.groupBy("key", F.col("grp").alias("other")).agg(
        F.max("reach").alias("other_reach"), *(F.first(c).alias(f"other_{c}") for c in ("members", "least_n", "most_n", "least_top")))


def _met(rows: DataFrame, matrix: DataFrame, percent: int) -> DataFrame:
    """(rep, other): texts with the groups that share an n-gram early enough to hold a similar text.

    All that two texts share comes no earlier than the first n-gram they share, so enough of both must
    follow it. A passage that many different texts end with is thus no reason to compare them.
    """
    # Texts of the smaller group ask; the larger group is opened.
    asks = (F.struct("members", "grp") < F.struct("other_members", "other")) & (
        F.col("n") * percent <= F.col("other_most_n") * 100) & (F.col("other_least_n") * percent <= F.col("n") * 100)
    early = (F.col("other_least_n") * percent <= F.col("reach")) & (F.col("n") * percent <= F.col("other_reach"))
    return rows.join(matrix, "key").where(asks & early).select("rep", "other").distinct()


def _across_groups(postings: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of texts in different groups that may link, by the token-group matrix."""
    rows = _grouped(postings, groups, percent)
    matrix = _matrix(rows)
    nearest = F.greatest(F.col("other_least_n"), F.ceil(F.col("n") * percent / 100))
    bound = (F.col("top") > F.col("other_least_top")) | (
        F.col("n") - F.col("len") + F.col("shared") >= _needed(F.col("n"), nearest, percent))
    opened = rows.join(_met(rows, matrix, percent), "rep").join(matrix, ["key", "other"]).groupBy("rep", "other").agg(
        F.count("*").alias("shared"), *(F.first(c).alias(c) for c in ("n", "top", "len", "other_least_n", "other_least_top"))
    ).where(bound).select("rep", "other")
    asking = rows.select("rep", "key", "n", "top", "len").join(opened, "rep")
    member = rows.select(F.col("grp").alias("other"), "key", F.col("rep").alias("b"), F.col("n").alias("n_b"),
                         F.col("top").alias("top_b"), F.col("len").alias("len_b"))
    needed = _needed(F.col("n"), F.col("n_b"), percent)
    fits = ((F.col("top") > F.col("top_b")) | (F.col("n") - F.col("len") + F.col("shared") >= needed)) & (
        (F.col("top_b") > F.col("top")) | (F.col("n_b") - F.col("len_b") + F.col("shared") >= needed))
    return asking.join(member, ["other", "key"]).groupBy(F.col("rep").alias("a"), "b").agg(
        F.count("*").alias("shared"), *(F.first(c).alias(c) for c in ("n", "top", "len", "n_b", "top_b", "len_b"))
    ).where(fits).select("a", "b")


def link_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest id reachable over links, the row's own if it has none.
    A text with fewer than ``width`` words is one n-gram. NULL and blank texts have none
    and link with nothing. Rows with a NULL id are kept with a NULL component and link
    with nothing; rows with equal ids are taken as one document.
    """
    spark = docs.sparkSession
    ship_package(spark)
    small_batches(spark)
    work = Workspace(spark, "ngram-join")
    texts = docs.select("doc_id", "text")
    often = texts.select("text").mapInArrow(_common_finder(width), "key long, n long").groupBy("key").agg(
        F.sum("n").alias("n")).where("n >= 50").orderBy(F.desc("n"), "key").limit(MAX_COMMON)
    common = np.sort(np.array([r.key for r in often.select("key").toLocalIterator()], np.uint64))

    prefixes = work.store(texts.mapInArrow(_prefix_maker(width, percent, common),
                                           texts.select("doc_id").schema.add("n", "long").add("digest", "binary").add("prefix", ArrayType(LongType()))))
    sets = work.store(prefixes.drop("prefix"))
    reps = work.store(prefixes.where("n > 0 AND doc_id IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("rep"), F.first("n").alias("n"), F.first("prefix").alias("prefix")).drop("digest"))
    work.drop(prefixes)
    known = sets.where("n > 0 AND doc_id IS NOT NULL")
    postings = work.store(_postings(reps))
    work.drop(reps)

    near = _verified(_leaders(postings), texts, width, percent, work)
    groups = components(near, work)
    far = _verified(_across_groups(postings, groups, percent), texts, width, percent, work)
    copies = known.join(known.groupBy("digest").agg(F.min("doc_id").alias("b")), "digest").select(
        F.col("doc_id").alias("a"), "b").where("a <> b")
    linked = components(near.unionByName(far).unionByName(copies), work)
    out = sets.select("doc_id", F.col("n").alias("n_shingles")).join(linked, F.col("doc_id") == linked.node, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    work.drop(postings, near, far)
    return out
