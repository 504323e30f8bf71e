"""Purchase channels (store, website, vendor): cleaning, storage, union and
sales reports.

Cleaning gives every column a snake_case name and keeps rows equal in every
column once; values are never trimmed or case-folded. Web purchases are stored
in one folder per UTC day. All reports count cleaned (distinct) rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.dates import utc_day
from cairn.operators import quality as Q
from cairn.operators.ranking import top_k
from cairn.operators.tables import clean, union_aligned
from cairn.operators.trends import share_pct
from cairn.session import fresh_dir, table_path
from cairn.sources.tables import materialize, run_concurrently, write_time_partitioned

CHANNELS = {"store": "store_purchases", "web": "web_purchases", "vendor": "vendor_purchases"}
# Reference value of the union's row-count check; a parameter, since the tables grow.
EXPECTED_UNION_ROWS = 45


def read_channel(spark: SparkSession, tables_dir: str, channel: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, CHANNELS[channel]))


def clean_store_purchases(raw: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Cleans and stores store purchases; returns the stored table and its timestamp check."""
    stored = materialize(clean(raw), path)
    return stored, Q.run_checks(stored, [Q.not_null("timestamp")], "clean_store_purchases")


def clean_web_purchases(raw: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Cleans web purchases and stores them by UTC day, replacing only the days present."""
    stored = write_time_partitioned(clean(raw), path, "timestamp", "day").drop("day")
    return stored, Q.run_checks(stored, [Q.not_null("timestamp")], "clean_web_purchases")


def clean_vendor_purchases(raw: DataFrame) -> DataFrame:
    """Cleans vendor purchases; no check."""
    return clean(raw)


def union_purchases(stores: DataFrame, web: DataFrame, vendors: DataFrame) -> DataFrame:
    """Appends the cleaned channels by name, padding what each lacks; no row is removed.

    Stores get ``vendor_id`` NULL; web gets ``vendor_id`` NULL and ``store_id`` '0';
    vendors get ``store_id`` '0' and ``climber_id`` NULL.
    """
    s = stores.withColumn("store_id", F.col("store_id").cast("string"))
    v = vendors.withColumn("vendor_id", F.col("vendor_id").cast("string"))
    out = union_aligned([
        (s, {"vendor_id": (None, "string")}),
        (web, {"vendor_id": (None, "string"), "store_id": ("0", "string")}),
        (v, {"store_id": ("0", "string"), "climber_id": (None, "string")}),
    ])
    return out.select("id", "timestamp", "store_id", "climber_id", "product_code", "quantity", "unit_price",
                      "vendor_id")


def union_checks(union: DataFrame, expected_rows: int = EXPECTED_UNION_ROWS) -> DataFrame:
    return Q.run_checks(union, [Q.count_equal(expected_rows)], "union_purchases")


def daily_purchases(cleaned: dict[str, DataFrame]) -> DataFrame:
    """Cleaned purchases per channel and UTC day (NULL times left out)."""
    parts = [df.where(F.col("timestamp").isNotNull()).select(F.lit(ch).alias("channel"),
                                                             utc_day("timestamp").alias("day"))
             for ch, df in cleaned.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("channel", "day").agg(F.count(F.lit(1)).alias("purchases"))


def purchase_repeats(raw: dict[str, DataFrame]) -> DataFrame:
    """Per channel: raw rows, rows left after removing exact repeats, and rows removed.

    One scan per channel: rows are grouped by all their columns (map-side
    combined), and the group sizes give both counts.
    """
    parts = []
    for ch, df in raw.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("input_rows"),
                                F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
                     .select(F.lit(ch).alias("channel"), "input_rows", "distinct_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("removed_rows", F.col("input_rows") - F.col("distinct_rows"))


def distinct_climbers_by_store(raw: DataFrame) -> DataFrame:
    """Distinct climbers (exact ids) and distinct purchase rows per store."""
    rows = raw.distinct()
    return rows.groupBy(F.col("StoreId").alias("store_id")).agg(
        F.count_distinct("ClimberId").cast("bigint").alias("climbers"),
        F.count(F.lit(1)).cast("bigint").alias("purchases"))


def top_stores(raw: DataFrame, k: int = 10) -> DataFrame:
    """The k stores with the most distinct purchase rows, ties by store id."""
    counts = raw.distinct().groupBy(F.col("StoreId").alias("store_id")).agg(F.count(F.lit(1)).alias("purchases"))
    best = top_k(counts, [F.col("purchases").desc(), F.col("store_id").asc()], k, "store_rank")
    return best.select(F.col("store_rank").cast("int"), "store_id", "purchases").orderBy("store_rank")


def top_climber_share(raw: DataFrame, k: int = 5) -> DataFrame:
    """The k climbers with the most distinct web purchases and their share of all known-climber purchases.

    The per-climber counts are map-side combined, so a climber making a tenth
    of all purchases adds no skew; the total is one scalar computed once.
    """
    counts = (raw.distinct().where(F.col("ClimberId").isNotNull())
              .groupBy(F.col("ClimberId").alias("climber_id")).agg(F.count(F.lit(1)).alias("purchases")))
    total = counts.agg(F.sum("purchases")).scalar()
    best = top_k(counts, [F.col("purchases").desc(), F.col("climber_id").asc()], k, "climber_rank")
    return best.select(F.col("climber_rank").cast("int"), "climber_id", "purchases",
                       share_pct(F.col("purchases"), total).alias("share_pct")).orderBy("climber_rank")


def approx_daily_climbers(raw: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct climbers per UTC day from a mergeable HLL sketch.

    ``hll_sketch_agg`` keeps exact-ish coupon lists while a day has few
    climbers and switches to 2^lg_config_k registers beyond that (relative
    standard error about 1.04 / 2^(lg_config_k / 2), 0.4% at 16). The sketches
    are combined map-side, so a busy day costs one small buffer per task.
    """
    known = raw.where(F.col("Timestamp").isNotNull() & F.col("ClimberId").isNotNull())
    sketches = known.groupBy(utc_day("Timestamp").alias("day")).agg(
        F.hll_sketch_agg("ClimberId", lg_config_k).alias("_sketch"))
    return sketches.select("day", F.hll_sketch_estimate("_sketch").cast("double").alias("climbers_estimate"))


def purchases_transform(store_raw: DataFrame, web_raw: DataFrame, vendor_raw: DataFrame, store_dir: str,
                        expected_rows: int = EXPECTED_UNION_ROWS) -> DataFrame:
    """The purchase transform flow: clean and store the channels, union them, report the three checks.

    The three channels are cleaned as concurrent jobs; the union reads their stored copies.
    """
    cleaned = run_concurrently({
        "store": partial(clean_store_purchases, store_raw, f"{store_dir}/clean_store_purchases"),
        "web": partial(clean_web_purchases, web_raw, f"{store_dir}/clean_web_purchases"),
        "vendor": partial(materialize, clean_vendor_purchases(vendor_raw), f"{store_dir}/clean_vendor_purchases"),
    })
    (stores, store_check), (web, web_check), vendors = cleaned["store"], cleaned["web"], cleaned["vendor"]
    union = materialize(union_purchases(stores, web, vendors), f"{store_dir}/union_purchases")
    return Q.union_checks([store_check, web_check, union_checks(union, expected_rows)])


# --- jobs over a folder of raw tables -------------------------------------------------------------

def clean_store_purchases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleans and stores store purchases, reporting the timestamp check."""
    stored, checks = clean_store_purchases(read_channel(spark, tables_dir, "store"),
                                           fresh_dir(spark, "clean_store_purchases"))
    Q.report(checks)
    return stored


def clean_web_purchases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleans web purchases into day folders, reporting the timestamp check."""
    stored, checks = clean_web_purchases(read_channel(spark, tables_dir, "web"),
                                         fresh_dir(spark, "clean_web_purchases"))
    Q.report(checks)
    return stored


def clean_vendor_purchases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_vendor_purchases(read_channel(spark, tables_dir, "vendor"))


def union_purchases_job(spark: SparkSession, tables_dir: str, expected_rows: int = EXPECTED_UNION_ROWS) -> DataFrame:
    """Stores the union of the cleaned channels and reports its row-count check."""
    cleaned = {ch: clean(read_channel(spark, tables_dir, ch)) for ch in CHANNELS}
    union = union_purchases(cleaned["store"], cleaned["web"], cleaned["vendor"])
    return Q.store_checked(union, fresh_dir(spark, "union_purchases"), [Q.count_equal(expected_rows)],
                           "union_purchases")


def daily_purchases_by_channel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_purchases({ch: clean(read_channel(spark, tables_dir, ch)) for ch in CHANNELS})


def purchase_repeats_by_channel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase_repeats({ch: read_channel(spark, tables_dir, ch) for ch in CHANNELS})


def distinct_climbers_by_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_climbers_by_store(read_channel(spark, tables_dir, "store"))


def top_stores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_stores(read_channel(spark, tables_dir, "store"))


def top_climber_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_climber_share(read_channel(spark, tables_dir, "web"))


def approx_daily_climbers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_climbers(read_channel(spark, tables_dir, "web"))
