"""Grouped aggregates: exact distinct counts, ordered collection and period counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.dates import decade


def count_distinct_by(df: DataFrame, keys: Sequence[str], column: str, alias: str) -> DataFrame:
    """Exact number of distinct non-null values per group (never the approximate form).

    Spark plans this as a two-stage aggregate keyed by (group, value), so a
    group holding much of the table is still spread over many tasks.
    """
    return df.groupBy(*keys).agg(F.count_distinct(column).alias(alias))


def _sort_fields(order_by: Sequence[str]) -> list[Column]:
    """Struct fields that sort ascending with NULLs last."""
    fields = []
    for i, c in enumerate(order_by):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(f"_o{i}"))
    return fields


def ordered_texts(value: str, order_by: Sequence[str]) -> Column:
    """Aggregate: a group's values as a list in ``order_by`` order (NULLs last), NULL values kept."""
    parts = F.array_sort(F.collect_list(F.struct(*_sort_fields(order_by), F.col(value).alias("_v"))))
    return F.transform(parts, lambda p: p["_v"])


def collect_ordered(df: DataFrame, keys: Sequence[str], value: str, order_by: Sequence[str], alias: str) -> DataFrame:
    """The values of each group as a list in ``order_by`` order (NULLs last), NULL values kept.

    A plain ``collect_list`` drops NULLs and has no order, so values travel in
    a struct together with their sort keys.
    """
    return df.groupBy(*keys).agg(ordered_texts(value, order_by).alias(alias))


def string_agg_ordered(df: DataFrame, keys: Sequence[str], column: str, sep: str, order_by: Sequence[str],
                       alias: str) -> DataFrame:
    """Joins a group's strings with ``sep`` in ``order_by`` order (NULL strings skipped)."""
    listed = collect_ordered(df, keys, column, order_by, alias)
    return listed.withColumn(alias, F.array_join(alias, sep))


def string_agg_all(df: DataFrame, column: str, sep: str, order_by: Sequence[str], alias: str) -> DataFrame:
    """Joins a whole column into one string in order; always one row, ``''`` for empty input."""
    parts = F.array_sort(F.collect_list(F.struct(*_sort_fields(order_by), F.col(column).alias("_v"))))
    return df.agg(F.coalesce(F.array_join(F.transform(parts, lambda p: p["_v"]), sep), F.lit("")).alias(alias))


def period_counts(df: DataFrame, date_col: str) -> DataFrame:
    """Row counts per year, per decade and per calendar month (1-12, years pooled).

    One scan with grouping sets; returns ``(period bigint, count bigint, type string)``
    with type ``year``, ``decade`` or ``month``. Empty periods are absent.
    """
    dated = df.where(F.col(date_col).isNotNull()).select(
        F.year(date_col).cast("bigint").alias("year"),
        decade(date_col).alias("decade"),
        F.month(date_col).cast("bigint").alias("month"))
    counted = dated.groupingSets([["year"], ["decade"], ["month"]], "year", "decade", "month").agg(
        F.count(F.lit(1)).alias("count"), F.grouping_id().alias("_g"))
    # grouping_id bits are (year, decade, month): the grouped column's bit is 0.
    kind = F.when(F.col("_g") == 3, "year").when(F.col("_g") == 5, "decade").otherwise("month")
    period = F.when(F.col("_g") == 3, F.col("year")).when(F.col("_g") == 5, F.col("decade")).otherwise(F.col("month"))
    return counted.select(period.alias("period"), F.col("count"), kind.alias("type"))
