"""Streaming versions of the lake and run-event jobs.

Each job reads one or more landing folders as file streams and keeps a stored
result current; its final state equals the batch job over all files, whatever
the arrival order, late rows and repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.dates import utc_day
from cairn.operators.events import default_rules, match_events, run_transitions, with_flow
from cairn.operators.quality import not_null, report, run_checks
from cairn.operators.tables import normalize_names, union_all
from cairn.plans.lake import CHECKED_FEEDS, FEEDBACK_SCHEMA, PURCHASE_SCHEMAS, SOCIAL_SCHEMA
from cairn.streaming.ingest import (add_new_rows, file_stream, foreach_batch, ingest_new_files, ingest_writer, read_if_exists, run_all_until_caught_up)

FLOW_RUNS_SCHEMA = "event_id bigint, ts timestamp, type string, event string"


def stream_climber_feedback(spark: SparkSession, landing: str, target: str, checkpoint: str) -> DataFrame:
    """Climber feedback files to a stored table with the file and load time of each row."""
    stored = ingest_new_files(spark, landing, FEEDBACK_SCHEMA, target, checkpoint, lineage=True)
    return stored.select(*[c.split(" ")[0] for c in FEEDBACK_SCHEMA.split(", ")], "raw_uri", "ingested_at")


def refresh_sources(spark: SparkSession, sources: dict[str, tuple[str, str]], store_dir: str) -> DataFrame:
    """Loads the new files of each source (name -> (landing folder, schema)) into its table.

    Returns one row per source with the stored row count. Each source keeps
    its own checkpoint, so its read progress survives stops and restarts; the
    sources' streams run side by side.
    """
    run_all_until_caught_up([ingest_writer(spark, landing, schema, f"{store_dir}/{name}",
                                           f"{store_dir}/_progress/{name}")
                             for name, (landing, schema) in sources.items()])
    return union_all([spark.read.parquet(f"{store_dir}/{name}").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                      .select(F.lit(name).alias("source_name"), "row_count") for name in sources])


def _clean_with_day(batch: DataFrame) -> DataFrame:
    cleaned = normalize_names(batch).distinct()
    return cleaned.withColumn("day", utc_day("timestamp"))


def stream_web_purchases_by_day(spark: SparkSession, landing: str, target: str, checkpoint: str) -> DataFrame:
    """Cleans arriving web purchases into a day-partitioned table of distinct rows.

    A repeat arriving in a later file or days late is left out, because its day
    holds the row already.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        add_new_rows(_clean_with_day(batch), batch_id, target)

    foreach_batch(spark, file_stream(spark, landing, PURCHASE_SCHEMAS["web"]), checkpoint, handle)
    stored = spark.read.parquet(target).drop("day", "batch")
    report(run_checks(stored, [not_null("timestamp")], "stream_web_purchases_by_day"))
    return stored


def stream_daily_purchase_counts(spark: SparkSession, landings: dict[str, str], store_dir: str) -> DataFrame:
    """Keeps per-channel daily counts of distinct purchases current as files arrive.

    Each channel's distinct rows live in a day-partitioned table. A batch adds
    the number of rows that are new to it as small counts of its own, which are
    summed when read. Running a stopped batch again replaces only its own counts.
    """
    counts_path = f"{store_dir}/daily_counts"

    def handler(channel: str):
        table = f"{store_dir}/clean_{channel}"

        def handle(batch: DataFrame, batch_id: int) -> None:
            new = add_new_rows(_clean_with_day(batch), batch_id, table)
            (new.where(F.col("timestamp").isNotNull()).groupBy("day").agg(F.count(F.lit(1)).alias("purchases"))
             .coalesce(1).write.mode("overwrite").parquet(f"{counts_path}/channel={channel}/batch={batch_id}"))

        return handle

    for channel, landing in landings.items():
        stream = file_stream(spark, landing, PURCHASE_SCHEMAS[channel])
        foreach_batch(spark, stream, f"{store_dir}/_progress/{channel}", handler(channel))
    added = spark.read.schema("day date, purchases long, channel string, batch long").parquet(counts_path)
    return added.groupBy("channel", "day").agg(F.sum("purchases").alias("purchases"))


def stream_feed_checks(spark: SparkSession, landing: str, store_dir: str) -> DataFrame:
    """Stores arriving social posts per feed and keeps the checked feeds' counts current.

    Rows go to a feed-partitioned table through the exactly-once file sink;
    the counts are a streaming aggregate (three groups of state) whose full
    result replaces the counts table after each batch. The two streams run side by side.
    """
    posts = file_stream(spark, landing, SOCIAL_SCHEMA)
    rows_writer = ingest_writer(spark, landing, SOCIAL_SCHEMA, f"{store_dir}/feeds", f"{store_dir}/_progress/feeds",
                                partition_by=["platform"])
    counts = (posts.where(F.col("platform").isin(*CHECKED_FEEDS)).groupBy("platform").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("id").isNull()).alias("null_ids"),
        F.count_if(F.col("timestamp").isNull()).alias("null_timestamps")))
    counts_path = f"{store_dir}/feed_checks"

    def replace(batch: DataFrame, _batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(counts_path)

    counts_writer = (counts.writeStream.outputMode("complete")
                     .option("checkpointLocation", f"{store_dir}/_progress/feed_checks").foreachBatch(replace))
    run_all_until_caught_up([rows_writer, counts_writer])
    feeds = spark.createDataFrame([(f,) for f in CHECKED_FEEDS], "platform string")
    stored = read_if_exists(spark, counts_path)
    out = feeds.join(stored, "platform", "left") if stored is not None else feeds.select(
        "platform", *[F.lit(None).alias(c) for c in ("rows", "null_ids", "null_timestamps")])
    return out.select("platform", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                    for c in ("rows", "null_ids", "null_timestamps")]).withColumn(
        "passed", (F.col("null_ids") == 0) & (F.col("null_timestamps") == 0))


def stream_run_triggers(spark: SparkSession, landing: str, target: str, checkpoint: str,
                        rules: DataFrame | None = None) -> DataFrame:
    """Emits each triggered action once as run events arrive, even when an event arrives twice.

    Copies of an event share its time, so a batch's actions are checked only
    against the stored actions of the same days before they are appended; a
    re-run batch finds its actions already stored and adds nothing.
    """
    rule_table = rules if rules is not None else default_rules(spark)

    def handle(batch: DataFrame, _batch_id: int) -> None:
        actions = (match_events(with_flow(batch).select("event_id", "ts", "type", "flow"), rule_table)
                   .select("event_id", "ts", "automation", "action", "target")
                   .dropDuplicates(["event_id", "automation", "action", "target"])
                   .withColumn("day", utc_day("ts")))
        stored = read_if_exists(spark, target)
        if stored is not None:
            days = actions.select("day").distinct()
            seen = stored.join(F.broadcast(days), "day", "left_semi")
            actions = actions.join(seen.select("event_id", "automation", "target"),
                                   ["event_id", "automation", "target"], "left_anti")
        actions.checkpoint().write.mode("append").partitionBy("day").parquet(target)

    foreach_batch(spark, file_stream(spark, landing, FLOW_RUNS_SCHEMA), checkpoint, handle)
    stored = read_if_exists(spark, target)
    if stored is None:
        return spark.createDataFrame([], "event_id bigint, ts timestamp, automation string, action string, target string")
    return stored.select("event_id", "ts", "automation", "action", "target")


def stream_run_status_transitions(spark: SparkSession, landing: str, store_dir: str) -> DataFrame:
    """Keeps run labels current as run events arrive, late events included.

    Distinct runs are kept in a day-partitioned table, and each flow's last run of every day in
    a small one beside it. A batch relabels the days on which it has runs and, for each of
    their flows, the next day with a run; the files of all other days stay as they are.
    Running a stopped batch again gives the same labels.
    """
    runs_path, lasts_path, labels_path = f"{store_dir}/runs", f"{store_dir}/last_runs", f"{store_dir}/labels"
    status = F.when(F.col("type") == "FlowRunSuccess", "success").when(F.col("type") == "FlowRunError", "error")
    last_run = F.max_by(F.struct("event_id", "ts", "status"), F.struct("ts", "event_id"))
    by_day = Window.partitionBy("flow").orderBy("day")

    def replace_days(rows: DataFrame, path: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        runs = (with_flow(batch).withColumn("status", status)
                .where(F.col("status").isNotNull() & F.col("flow").isNotNull())
                .select("event_id", "flow", "ts", "status").distinct().withColumn("day", utc_day("ts")))
        arrived = [r.day for r in runs.select("day").distinct().collect()]  # bounded by the calendar
        if not arrived:
            return
        add_new_rows(runs, batch_id, runs_path)
        stored = spark.read.parquet(runs_path).drop("batch")
        replace_days(stored.where(F.col("day").isin(arrived)).groupBy("flow", "day").agg(last_run.alias("last")), lasts_path)
        lasts = spark.read.parquet(lasts_path).select(
            "flow", "day", F.lag("day").over(by_day).alias("day_before"), F.lag("last").over(by_day).alias("before"))
        follows = F.col("day_before").isin(arrived)
        stale = sorted({*arrived, *(r.day for r in lasts.where(follows).select("day").distinct().collect())})
        # A flow's run before a relabelled day is added where its own day isn't relabelled.
        seed = (lasts.where(F.col("day").isin(stale) & ~F.col("day_before").isin(stale))
                .select("flow", "before.*", "day").withColumn("_seed", F.lit(True)))
        recent = stored.where(F.col("day").isin(stale)).withColumn("_seed", F.lit(False))
        replace_days(run_transitions(recent.unionByName(seed)).where(~F.col("_seed")).drop("_seed"), labels_path)

    foreach_batch(spark, file_stream(spark, landing, FLOW_RUNS_SCHEMA), f"{store_dir}/_progress", handle)
    return spark.read.parquet(labels_path).select("event_id", "flow", "ts", "status", "previous_status", "transition")


def start_hourly_refresh(spark: SparkSession, sources: dict[str, tuple[str, str]], store_dir: str,
                         every: str = "1 hour") -> list:
    """Starts one long-running stream per source that loads new files every ``every``.

    Each shares its checkpoint with ``refresh_sources``, so the two can be
    mixed: a scheduled one-off run and the long-running query never load a
    file twice. Returns the running queries.
    """
    queries = []
    for name, (landing, schema) in sources.items():
        writer = (file_stream(spark, landing, schema).writeStream.format("parquet")
                  .option("path", f"{store_dir}/{name}")
                  .option("checkpointLocation", f"{store_dir}/_progress/{name}"))
        queries.append(writer.trigger(processingTime=every).start())
    return queries
