"""Mixing document sources so that each reaches its target share of all words.

A source's target over its size is the expected number of copies of each of its documents.
The whole part is taken as it is. The fractions are settled by pivotal rounding (Deville
and Tillé, 1998) over words: a document is paired with the next smaller one, or with as many
as it takes, and words pass between the two sides, in a random direction that keeps all
expectations, until one side is taken fully or not at all. The sum of words never changes,
so a source misses its target by less than one, mostly small, document.

Every source is cut into chunks of bounded size that are rounded side by side. Each leaves
one unsettled document at most, and these meet in the next level of a reduction tree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cairn.llm.storage import Workspace, unused
from cairn.operators.lookup import bounded_broadcast
from cairn.session import ship_package

CHUNK_DOCS = 50_000  # documents rounded in one task


def cyclic_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """(source, weight): the sources by code point, NULL last, weigh 1 to ``cycle``, repeating."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return docs.select("source").distinct().select("source", (place % cycle + 1).cast("double").alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, max_copies: int = 3) -> DataFrame:
    """(source, source_size, target) in words, from (source, size) rows.

    The targets share all words by weight, but none exceeds ``max_copies`` times its
    source; what is cut off goes to the others by weight. A source without a weight
    gets nothing.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = weights.select(F.col("source").alias("name"), "weight")
    rows = totals.join(named, F.col("source").eqNullSafe(F.col("name")), "left").select(
        "source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    # Sources reach their cap in this order as the words for each unit of weight increase.
    full_at = F.when(F.col("weight") > 0, F.col("source_size") * max_copies / F.col("weight"))
    order = Window.orderBy(F.asc_nulls_last(full_at), F.asc_nulls_last("source"))
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    capped = F.coalesce(F.sum(F.when(F.col("weight") > 0, F.col("source_size") * max_copies)).over(before), F.lit(0))
    everything = F.sum("source_size").over(Window.partitionBy())
    level = rows.withColumn("full_at", full_at).withColumn("level", F.when(
        F.col("weight") > 0, (everything - capped) / F.sum("weight").over(after)))
    reached = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(Window.partitionBy())
    target = F.least((F.col("source_size") * max_copies).cast("double"), F.coalesce(reached["level"] * F.col("weight"), F.lit(0.0)))
    return level.select("source", "source_size", target.alias("target"))


def settle(sizes: np.ndarray, shares: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Rounds shares between 0 and 1, given by falling size, and keeps sum(sizes * shares).

    At most one share stays a fraction, mostly that of one of the smallest documents.
    """
    words, out = sizes.tolist(), shares.tolist()
    for i, draw in enumerate(rng.random(len(out)).tolist()):
        size, share = words[i], out[i]
        if not 0 < share < 1:
            continue
        if size <= 0:
            out[i] = float(draw < share)
            continue
        missing, held = (1 - share) * size, share * size
        to_give = room = 0.0
        stop = i + 1
        while stop < len(out) and (to_give < missing or room < held):
            to_give += words[stop] * out[stop]
            room += words[stop] * (1 - out[stop])
            stop += 1
        up, down = min(missing, to_give), min(held, room)
        if up <= 0 or down <= 0:
            continue
        if draw * (up + down) < down:
            out[i] = _snapped(share + up / size)
            out[i + 1 : stop] = [_snapped(x * (1 - up / to_give)) for x in out[i + 1 : stop]]
        else:
            out[i] = _snapped(share - down / size)
            out[i + 1 : stop] = [_snapped(x + (1 - x) * down / room) for x in out[i + 1 : stop]]
    return np.array(out)


def _snapped(share: float) -> float:
    return float(round(share)) if min(share, 1 - share) < 1e-9 else share


def plan_copies(sizes: DataFrame, weights: DataFrame, max_copies: int = 3, seed: int = 5) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) from rows of (doc_id, source, size).

    Rows with equal id and source are one document of their joint size. The result depends
    on the rows and the seed, not on their order or partitions.
    """
    spark = sizes.sparkSession
    ship_package(spark)
    work = Workspace(spark, "mixing")
    docs = work.store(sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size")))
    targets = work.store(source_targets(docs, weights, max_copies).withColumnRenamed("source", "name"))
    chunks = F.ceil(F.count("*") / CHUNK_DOCS).alias("chunks")
    counts = docs.groupBy(F.col("source").alias("counted")).agg(chunks)
    facts = targets.join(counts, F.col("name").eqNullSafe(F.col("counted"))).drop("counted")
    draw = F.xxhash64(F.lit(seed), "doc_id")
    share = F.when(F.col("source_size") > 0, F.least(F.lit(float(max_copies)), F.col("target") / F.col("source_size"))).otherwise(0.0)
    rows = docs.join(bounded_broadcast(facts), F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "source", "size", "source_size", "target", share.alias("share"), draw.alias("draw"),
        F.pmod(draw, F.greatest("chunks", F.lit(1))).alias("chunk"))
    rows = rows.withColumn("whole", F.floor("share")).withColumn("share", F.col("share") - F.floor("share"))
    schema = rows.schema

    def rounded(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["size", "draw"], ascending=[False, True], kind="stable")
        rng = np.random.default_rng([seed, int(frame.draw.min()) & 0xFFFFFFFF, len(frame)])
        return frame.assign(share=settle(frame["size"].to_numpy(), frame.share.to_numpy(), rng))

    done = []
    unsettled = (F.col("share") > 0) & (F.col("share") < 1)
    while True:
        level = work.store(rows.groupBy("source", "chunk").applyInPandas(rounded, schema))
        done.append(level.where(~unsettled))
        rest = level.where(unsettled)
        widest = rest.agg(F.max("chunk")).first()[0]
        if not widest:  # At most one document for each source is left.
            last = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
            done.append(rest.withColumn("share", (last < F.col("share")).cast("double")))
            break
        rows = rest.withColumn("chunk", F.floor(F.col("chunk") / CHUNK_DOCS))
    settled = done[0]
    for part in done[1:]:
        settled = settled.unionByName(part)
    return settled.select("doc_id", "source", "size", "source_size", "target",
                          (F.col("whole") + F.round("share")).cast("int").alias("copies"))


@F.pandas_udf(LongType())
def word_count(texts: pd.Series) -> pd.Series:
    """Words between blanks of texts given as binary; 0 for NULL."""
    return pd.Series([len(t.split()) if t else 0 for t in texts], dtype="int64")


def mix(docs: DataFrame, weights: DataFrame, max_copies: int = 3, seed: int = 5, column: str = "copies") -> DataFrame:
    """``docs`` (doc_id, source, text and others) with the number of copies the mix takes of each row.

    It stands in ``column``; an existing column of that name is replaced.
    """
    docs = docs.drop(column)
    key, origin = unused(docs, "_id"), unused(docs, "_source")
    ship_package(docs.sparkSession)
    sizes = docs.select("doc_id", "source", word_count(F.col("text").cast("binary")).alias("size"))
    plan = plan_copies(sizes, weights, max_copies, seed).select(
        F.col("doc_id").alias(key), F.col("source").alias(origin), F.col("copies").alias(column))
    same = F.col("doc_id").eqNullSafe(F.col(key)) & F.col("source").eqNullSafe(F.col(origin))
    return docs.join(plan, same).drop(key, origin)
