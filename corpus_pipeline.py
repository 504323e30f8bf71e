"""From raw documents to shuffled training shards, in stages.

Each stage takes (spark, docs, tables_dir) and returns what it keeps of the documents it
is given, with the same columns; the last one adds ``shard`` and ``slot``. Empty tables, repeated
rows, NULLs in any column and further columns of any name are fine. ``run`` stores every stage's result in the shared checkpoint folder and reads it
back for the next one, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import decontamination, mixing, ngram_join, sharding, toxicity
from cairn.llm.queries import toxicity_prior
from cairn.llm.storage import Workspace, unused
from cairn.session import table_path

SHARDS = 40


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents with a toxicity below 0.7, learned from the reviewed ones; those without text stay."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    model = toxicity.train_toxicity(docs, labels.where("toxic = 1"), toxicity_prior(labels))
    score = unused(docs, "toxicity")
    return toxicity.score_toxicity(docs, model, score).where(F.col(score) < 0.7).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first row of every group of near copies, and all rows without text.

    Rows are told apart by numbers of their own, so repeated and missing ids do no harm.
    """
    number = unused(docs, "number")
    rows = Workspace(spark, "numbered").store(docs.withColumn(number, F.monotonically_increasing_id()))
    groups = ngram_join.link_documents(rows.select(F.col(number).alias("doc_id"), "text"))
    repeated = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(number))
    return rows.join(repeated, number, "left_anti").select(docs.columns)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts benchmark passages out of documents and drops documents that mostly consist of them."""
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return decontamination.remove_contamination(docs, items).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that the sources reach their target shares."""
    copies = unused(docs, "copies")
    mixed = mixing.mix(docs, mixing.cyclic_weights(docs), column=copies)
    return mixed.select(F.explode(F.array_repeat(F.struct(*docs.columns), F.col(copies))).alias("row")).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deals the documents out to shards in random order; existing columns ``shard`` and ``slot`` are replaced."""
    return sharding.shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", remove_benchmark_text),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for _, stage in STAGES:
        docs = work.store(stage(spark, docs, tables_dir))
    return docs
