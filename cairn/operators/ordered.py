"""Calculations along an order, for keys of any size.

A window over a key puts all its rows into one task. Here rows are dealt out by ranges of key
and order instead, so that a busy key spreads over many tasks. Each task works through its own
stretch; what a key needs to know of earlier stretches is a summary with at most two rows for
each range, which is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from cairn.session import fresh_dir
from cairn.sources.tables import materialize


def in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """A stored copy of ``df`` in ranges of ``keys`` and ``order``, numbered by ``part``.

    Storing it fixes which row is in which range. Rows equal in ``keys`` and ``order`` share one.
    """
    ranged = df.repartitionByRange(*keys, *order).withColumn("part", F.spark_partition_id())
    return materialize(ranged, fresh_dir(df.sparkSession, "ordered"))


def stretch(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    """The rows of a key within one range."""
    return Window.partitionBy("part", *keys).orderBy(*order)


def split_keys(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(part, keys) of the keys whose rows lie in several ranges: at most two for each range."""
    ends = parts.groupBy("part").agg(F.min(F.struct(*keys)).alias("first"), F.max(F.struct(*keys)).alias("last"))
    found = ends.select("part", F.explode(F.array_distinct(F.array("first", "last"))).alias("key")).select("part", "key.*")
    return found.withColumn("ranges", F.count("*").over(Window.partitionBy(*keys))).where("ranges > 1").drop("ranges")


def _carried(parts: DataFrame, keys: Sequence[str], summary: Column, merge: Column) -> DataFrame:
    """(part, keys, carried): ``merge`` of the summaries of a key's earlier ranges."""
    split = split_keys(parts, keys)
    closing = parts.join(F.broadcast(split), ["part", *keys], "left_semi").groupBy("part", *keys).agg(summary.alias("summary"))
    earlier = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return closing.select("part", *keys, merge.over(earlier).alias("carried")).where("carried IS NOT NULL")


def with_latest(parts: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str) -> DataFrame:
    """Adds the value of the latest earlier row of the same key that has one, NULL if there is none.

    ``parts`` comes from ``in_order``; ``order`` must leave no ties between rows with different values.
    """
    summary = F.max_by(value, F.when(value.isNotNull(), F.struct(*order)))
    carried = _carried(parts, keys, summary, F.last("summary", ignorenulls=True))
    here = F.last(value, ignorenulls=True).over(stretch(keys, order).rowsBetween(Window.unboundedPreceding, -1))
    return parts.withColumn(name, here).join(F.broadcast(carried), ["part", *keys], "left").withColumn(
        name, F.coalesce(name, "carried")).drop("carried")


def with_running_total(parts: DataFrame, keys: Sequence[str], order: Sequence[str], amount: Column, name: str) -> DataFrame:
    """Adds the sum of ``amount`` over all earlier rows of the same key, 0 for its first row."""
    carried = _carried(parts, keys, F.sum(amount), F.sum("summary"))
    here = F.sum(amount).over(stretch(keys, order).rowsBetween(Window.unboundedPreceding, -1))
    return parts.withColumn(name, here).join(F.broadcast(carried), ["part", *keys], "left").withColumn(
        name, F.coalesce(name, F.lit(0)) + F.coalesce("carried", F.lit(0))).drop("carried")
