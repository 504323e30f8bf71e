"""Dimension lookups.

Dimensions are joined by broadcast only behind a row-count check; beyond the
bound the join is a regular shuffle join that adaptive execution may still
turn into a broadcast at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import checkpoint_root

DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_MAP_KEYS = 1_000  # a map is searched key by key


def bounded_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(dim)`` when it has at most ``max_rows`` rows, else ``dim`` unchanged."""
    return F.broadcast(dim) if dim.limit(max_rows + 1).count() <= max_rows else dim


def inner_lookup(df: DataFrame, dim: DataFrame, left_on: str, right_on: str,
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Inner equi-join to a dimension; unknown and NULL codes drop out."""
    small = bounded_broadcast(dim, max_broadcast_rows)
    return df.join(small, df[left_on] == small[right_on], "inner")


def lookup_array(df: DataFrame, ids_col: str, dim: DataFrame, key: str, value: str, out_col: str,
                 max_map_keys: int = DEFAULT_MAP_KEYS) -> DataFrame:
    """Maps an id list to a list of names, one output row per input row.

    For each id in order it gives the values of every dimension row with that
    key (a key with two rows adds both, in value order), NULL for an unknown id, and ``[]`` for
    a NULL or empty list. Repeated ids repeat.

    With at most ``max_map_keys`` distinct keys, the dimension becomes one
    key-to-values map computed once as a scalar subquery and looked up inside
    each row, so the large table is never shuffled. A larger dimension goes
    through explode, join and regroup on a pinned row id.
    """
    grouped = (dim.where(F.col(key).isNotNull())
               .groupBy(F.col(key).alias("_k")).agg(F.array_sort(F.collect_list(value)).alias("_vals")))
    value_type = dim.schema[value].dataType.simpleString()
    missing = F.array(F.lit(None).cast(value_type))
    empty = F.array().cast(f"array<{value_type}>")
    if grouped.limit(max_map_keys + 1).count() <= max_map_keys:
        mapping = grouped.agg(F.map_from_entries(F.collect_list(F.struct("_k", "_vals"))).alias("_m")).scalar()
        names = F.flatten(F.transform(ids_col, lambda x: F.coalesce(F.try_element_at(F.col("_lookup_map"), x), missing)))
        return (df.withColumn("_lookup_map", mapping)
                .withColumn(out_col, F.coalesce(names, empty)).drop("_lookup_map"))
    checkpoint_root(df.sparkSession)
    base = df.withColumn("_rid", F.monotonically_increasing_id()).checkpoint()
    exploded = base.select("_rid", F.posexplode(ids_col).alias("_pos", "_id"))
    matched = exploded.join(grouped, exploded["_id"] == grouped["_k"], "left")
    regrouped = (matched.groupBy("_rid")
                 .agg(F.array_sort(F.collect_list(F.struct("_pos", F.coalesce("_vals", missing).alias("_v")))).alias("_parts"))
                 .select("_rid", F.flatten(F.transform("_parts", lambda p: p["_v"])).alias(out_col)))
    return (base.join(regrouped, "_rid", "left")
            .withColumn(out_col, F.coalesce(out_col, empty)).drop("_rid"))


def explode_non_null(df: DataFrame, column: str, alias: str, cast: str | None = None) -> DataFrame:
    """Pairs each row with each non-null element of a list (NULL and empty lists give no rows)."""
    elem = F.explode(F.array_compact(column))
    return df.select("*", (elem.cast(cast) if cast else elem).alias(alias))

