"""Ranks, per-group top n, repeatable per-group samples and global top k.

Per-group top n uses ``row_number`` followed by a filter, which Spark plans
with ``WindowGroupLimit``: each task keeps only its n best rows per group
before the shuffle, so a group holding a third of the table costs no more than
a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cairn.functions.text import random_key


def _order(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def rank_within(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], rank_col: str) -> DataFrame:
    """Numbers rows from 1 in each group; ties get different numbers (break them in ``order_by``)."""
    w = Window.partitionBy(*keys).orderBy(*_order(order_by))
    return df.withColumn(rank_col, F.row_number().over(w))


def top_n_per_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int,
                    rank_col: str = "_rank", keep_rank: bool = True) -> DataFrame:
    """The first ``n`` rows of each group with their rank."""
    ranked = rank_within(df, keys, order_by, rank_col).where(F.col(rank_col) <= n)
    return ranked if keep_rank else ranked.drop(rank_col)


def sample_per_group(df: DataFrame, keys: Sequence[str], n: int, seed: int,
                     id_cols: Sequence[str] | None = None, rank_col: str = "_sample_rank") -> DataFrame:
    """A uniform sample without replacement of ``min(n, group size)`` rows per group.

    Rows are ordered by a seeded hash of their values and, for repeated rows, of
    the number of the copy. The sample is thus the same for the same seed however
    the input is split or ordered, and each copy is drawn on its own. Only hashes
    are ranked; the rows themselves are fetched afterwards.
    """
    row = F.xxhash64(*(id_cols or df.columns)).alias("_row")
    copies = df.select(*keys, row).groupBy(*keys, "_row").agg(F.count(F.lit(1)).alias("_n"))
    numbered = copies.select(*keys, "_row", F.explode(F.sequence(F.lit(1).cast("long"), "_n")).alias("_copy"))
    drawn = top_n_per_group(numbered, keys, [random_key(seed, "_row", "_copy"), "_row", "_copy"], n, rank_col)
    taken = drawn.groupBy(*(F.col(k).alias(f"_of_{k}") for k in keys), F.col("_row").alias("_drawn")).agg(
        F.count(F.lit(1)).alias("_taken"))
    same = row == F.col("_drawn")
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"_of_{key}"))
    found = rank_within(df.join(taken, same), [*keys, "_drawn"], ["_drawn"], rank_col)
    return found.where(F.col(rank_col) <= F.col("_taken")).select(df.columns)


def with_row_id(df: DataFrame, name: str = "_row_id") -> DataFrame:
    """A unique (not dense) temporary id per row; checkpoint before relying on it twice."""
    return df.withColumn(name, F.monotonically_increasing_id())


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int, rank_col: str) -> DataFrame:
    """Global top ``k`` rows numbered 1..k.

    ``orderBy().limit()`` is planned as ``TakeOrderedAndProject`` (a per-task
    top k, then a merge of at most k rows per task); the rank is then numbered
    over those k rows only.
    """
    order = _order(order_by)
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def preview(df: DataFrame, n: int = 5, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows, in a repeatable order when one is given."""
    return (df.orderBy(*_order(order_by)) if order_by else df).limit(n)
