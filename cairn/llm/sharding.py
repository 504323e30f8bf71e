"""Random order for more records than fit in memory, written as shards of equal length.

A two-pass external shuffle. The first pass scatters the records by a seeded hash into
buckets that fit in a task's memory. The second shuffles each bucket (Fisher-Yates) and
numbers its records on from the buckets before it. The shards are equal stretches of that
order, so a bucket reaches few of them and writes few files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BYTES = 24 << 20


def record_bytes(df: DataFrame):
    """Approximate bytes of a row: its texts and binaries, and 16 for every column."""
    long = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in df.dtypes if kind in ("string", "binary")]
    return sum(long, F.lit(16 * len(df.columns))).cast("long")


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 11, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot``, the gapless place in the shard, in random order.

    Shard lengths differ by one row at most. Every row is kept, repeated ones included.
    Existing columns named ``shard`` or ``slot`` are replaced. Equal rows share a bucket.
    """
    df = df.drop("shard", "slot")
    total = df.agg(F.sum(record_bytes(df))).first()[0] or 0
    buckets = total // bucket_bytes + 1
    scatter = F.xxhash64(F.lit(seed), *df.columns)
    bucket = F.pmod(scatter, F.lit(buckets)).alias("bucket")
    # One row for each bucket: its first place in the whole order.
    counts = df.groupBy(bucket).agg(F.count("*").alias("n"))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"),
                           F.sum("n").over(Window.partitionBy()).alias("rows"))
    record = F.struct(scatter.alias("draw"), F.struct(*df.columns).alias("record"))
    filled = df.groupBy(bucket).agg(F.collect_list(record).alias("records")).join(starts, "bucket")
    shuffled = F.shuffle(F.array_sort("records"), seed)
    placed = filled.select("start", "rows", F.posexplode(shuffled).alias("at", "item"))
    place, least, longer = F.col("start") + F.col("at"), F.floor(F.col("rows") / shards), F.col("rows") % shards
    in_longer = place < longer * (least + 1)
    after = place - longer * (least + 1)
    shard = F.when(in_longer, F.floor(place / (least + 1))).otherwise(longer + F.floor(after / F.greatest(least, F.lit(1))))
    slot = F.when(in_longer, place % (least + 1)).otherwise(after % F.greatest(least, F.lit(1)))
    return placed.select("item.record.*", shard.cast("int").alias("shard"), slot.cast("long").alias("slot"))


def write_shards(df: DataFrame, path: str) -> None:
    """Writes the result of ``shuffle_into_shards`` with one folder for each shard."""
    df.write.partitionBy("shard").parquet(path)
