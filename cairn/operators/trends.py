"""Period analytics behind the film report: era counts, peaks, growth,
category series, shares and distinct totals. All inputs here are already
aggregated (one row per period or category), so they are small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def label_ranges(c: Column | str, ranges: Sequence[tuple[str, int, int]]) -> Column:
    """CASE over inclusive ``(label, low, high)`` ranges; NULL outside all of them."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for label, low, high in ranges:
        expr = (F.when if expr is None else expr.when)(col.between(low, high), F.lit(label))
    return expr


def ranges_frame(spark: SparkSession, ranges: Sequence[tuple[str, int, int]], label_col: str) -> DataFrame:
    """The range labels as a small table, so that empty ranges still give a row."""
    return spark.createDataFrame([(label,) for label, _, _ in ranges], f"{label_col} string")


def count_by_range(df: DataFrame, value_col: str, ranges: Sequence[tuple[str, int, int]], label_col: str,
                   distinct_col: str | None = None, count_col: str = "count") -> DataFrame:
    """Counts per named range, every range present (0 when empty).

    With ``distinct_col`` it counts distinct values of that column per range.
    """
    labelled = df.select(label_ranges(value_col, ranges).alias(label_col), *([distinct_col] if distinct_col else []))
    agg = F.count_distinct(distinct_col) if distinct_col else F.count(F.lit(1))
    counted = labelled.where(F.col(label_col).isNotNull()).groupBy(label_col).agg(agg.alias(count_col))
    labels = ranges_frame(df.sparkSession, ranges, label_col)
    return (F.broadcast(labels).join(counted, label_col, "left")
            .select(label_col, F.coalesce(count_col, F.lit(0)).cast("bigint").alias(count_col)))


def peak_periods(counts: DataFrame, type_col: str, period_col: str, count_col: str) -> DataFrame:
    """Busiest and quietest period of each type; ties go to the smaller period.

    Gives ``(type, extreme, period, count)``.
    """
    busiest = Window.partitionBy(type_col).orderBy(F.col(count_col).desc(), F.col(period_col).asc())
    quietest = Window.partitionBy(type_col).orderBy(F.col(count_col).asc(), F.col(period_col).asc())
    hi = counts.withColumn("_r", F.row_number().over(busiest)).where("_r = 1").withColumn("extreme", F.lit("busiest"))
    lo = counts.withColumn("_r", F.row_number().over(quietest)).where("_r = 1").withColumn("extreme", F.lit("quietest"))
    return hi.unionByName(lo).select(F.col(type_col).alias("type"), "extreme", F.col(period_col).alias("period"),
                                     F.col(count_col).alias("count"))


def period_growth(counts: DataFrame, keys: Sequence[str], period_col: str, value_col: str, step: int,
                  previous_col: str, growth_col: str = "growth") -> DataFrame:
    """Each row's value with the value of ``period - step`` in the same group and their ratio.

    The previous value is NULL when that exact period is absent (not merely the
    previous present row), and so is the growth.
    """
    prev = counts.select(*keys, (F.col(period_col) + step).alias(period_col), F.col(value_col).alias(previous_col))
    out = counts.join(prev, [*keys, period_col], "left")
    return out.withColumn(growth_col, F.try_divide(F.col(value_col).cast("double"), F.col(previous_col)))


def top_categories(counts: DataFrame, category: str, value_col: str, k: int, total_col: str,
                   rank_col: str) -> DataFrame:
    """The ``k`` categories with the largest summed value, ties by name, numbered 1..k."""
    totals = counts.groupBy(category).agg(F.sum(value_col).cast("bigint").alias(total_col))
    order = [F.col(total_col).desc(), F.col(category).asc_nulls_last()]
    best = totals.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_category_series(counts: DataFrame, category: str, period_col: str, value_col: str, k: int) -> DataFrame:
    """Period-by-category series of the ``k`` largest categories, 0 where a period lacks one.

    The k labels are a bounded list; every present period is paired with them
    by exploding a literal array, then the counts are joined on.
    """
    kept = [r[0] for r in top_categories(counts, category, value_col, k, "_total", "_rank").select(category).collect()]
    periods = counts.select(period_col).distinct()
    grid = periods.select(period_col, F.explode(F.array(*[F.lit(x) for x in kept]) if kept else
                                                F.array().cast("array<string>")).alias(category))
    return (grid.join(counts.select(period_col, category, value_col), [period_col, category], "left")
            .select(period_col, category, F.coalesce(value_col, F.lit(0)).cast("bigint").alias(value_col)))


def share_pct(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half away from zero to one decimal."""
    return F.round(F.lit(100.0) * part / whole, 1)


def share_of_total(counts: DataFrame, value_col: str, share_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Each row's percentage of the sum of its group (of the whole table without keys)."""
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return counts.withColumn(share_col, share_pct(F.col(value_col), F.sum(value_col).over(w)))


def distinct_total(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Number of distinct non-null values in a column, as one row."""
    return df.agg(F.count_distinct(column).cast("bigint").alias(alias))
