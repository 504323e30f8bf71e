"""Incremental ingestion of growing file sets with Structured Streaming.

Each source is a folder that receives new files over time (in any sub-folder
layout). A run reads only the files its checkpoint has not seen, processes
them and stops (``availableNow``), so an hourly schedule keeps tables current
and a stopped run resumes where it left off. Exactly-once delivery comes from
the file sink's commit log, or, for merges, from writing each micro-batch
idempotently: a batch re-run after a failure rewrites the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cairn.sources.files import with_lineage


def file_stream(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of files arriving anywhere under ``path``."""
    reader = spark.readStream.format(fmt).schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def run_until_caught_up(writer) -> None:
    """Starts a stream that processes everything available, then waits for it to stop."""
    run_all_until_caught_up([writer])


def run_all_until_caught_up(writers: list) -> None:
    """Starts independent streams together, each processing everything available, and waits for all.

    Their micro-batches share the cluster instead of queueing behind each
    other. The first failure is raised once every stream has stopped.
    """
    queries, errors = [], []
    for writer in writers:
        try:
            queries.append(writer.trigger(availableNow=True).start())
        except Exception as error:
            errors.append(error)
    for query in queries:
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            errors.append(error)
    if errors:
        raise errors[0]


def ingest_writer(spark: SparkSession, source: str, schema: StructType | str, target: str, checkpoint: str,
                  fmt: str = "parquet", lineage: bool = False, partition_by: list[str] | None = None):
    """The not yet started stream that appends the rows of new files under ``source`` to ``target``."""
    rows = file_stream(spark, source, schema, fmt)
    if lineage:
        rows = with_lineage(rows)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", target)
    return writer.partitionBy(*partition_by) if partition_by else writer


def ingest_new_files(spark: SparkSession, source: str, schema: StructType | str, target: str, checkpoint: str,
                     fmt: str = "parquet", lineage: bool = False, partition_by: list[str] | None = None) -> DataFrame:
    """Appends the rows of files not read before to a stored table; returns the stored table.

    Every input row lands once per occurrence: repeats stay, a rerun with no
    new files adds nothing and a restart neither loses nor doubles rows. With
    ``lineage`` each row also gets its file path and the run's start time.
    """
    run_until_caught_up(ingest_writer(spark, source, schema, target, checkpoint, fmt, lineage, partition_by))
    return spark.read.parquet(target)


def foreach_batch(spark: SparkSession, stream: DataFrame, checkpoint: str,
                  handle: Callable[[DataFrame, int], None]) -> None:
    """Runs ``handle(batch, batch_id)`` on every micro-batch of available files."""
    run_until_caught_up(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle))


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table, or None if its folder doesn't exist; any other fault is raised."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return spark.read.parquet(path) if files.exists(folder) else None


def add_new_rows(batch: DataFrame, batch_id: int, path: str, day_col: str = "day") -> DataFrame:
    """Adds the rows of a batch that a table doesn't hold yet, and returns them as stored.

    The table keeps distinct rows in one folder for each day and batch. A batch only ever
    writes its own folders and compares itself with those of other batches, on its own
    days. If it stops midway, running it again therefore gives the same table.
    """
    spark = batch.sparkSession
    new = batch.distinct()
    stored = read_if_exists(spark, path)
    if stored is not None and "batch" in stored.columns:
        days = [r[0] for r in batch.select(day_col).distinct().collect()]  # bounded by the calendar
        same_day = F.col(day_col).isin([d for d in days if d is not None])
        if None in days:
            same_day = same_day | F.col(day_col).isNull()
        new = new.subtract(stored.where(same_day & (F.col("batch") != batch_id)).select(batch.columns))
    new.withColumn("batch", F.lit(batch_id)).repartition(F.col(day_col)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy(day_col, "batch").parquet(path)
    written = read_if_exists(spark, path)
    if "batch" not in written.columns:  # nothing but empty batches so far
        return new
    return written.where(F.col("batch") == batch_id).select(batch.columns)
