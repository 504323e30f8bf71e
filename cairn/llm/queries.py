"""Each operator applied to the tables of a folder, reduced to ids, counts and digests."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import (
    chat,
    credentials,
    decontamination,
    language_model,
    mixing,
    ngram_join,
    phrases,
    quality_rules,
    repeated_lines,
    sharding,
    simhash,
    token_alignment,
    toxicity,
)
from cairn.llm.storage import Workspace
from cairn.session import ship_package, table_path


def _fold(key: str, folds: int) -> Column:
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def toxicity_prior(labels: DataFrame) -> float:
    """Share of toxic rows among the labelled ones; one percent where nothing is labelled."""
    return labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.01


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the ids."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    held_out = _fold("doc_id", 3) == 1
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(~held_out).select("doc_id", "toxic")
    model = toxicity.train_toxicity(docs.where(~held_out), labels.where("toxic = 1"), toxicity_prior(labels))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked by shared runs of five words, with the smallest id of their component."""
    return ngram_join.link_documents(spark.read.parquet(table_path(tables_dir, "documents")))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the mix takes of every document when the sources weigh 1, 2, 3, repeating."""
    ship_package(spark)
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    sizes = docs.select("doc_id", "source", mixing.word_count(F.col("text").cast("binary")).alias("size"))
    return mixing.plan_copies(sizes, mixing.cyclic_weights(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in a run of ten words of a benchmark item."""
    found = decontamination.find_contamination(
        spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text"),
        spark.read.parquet(table_path(tables_dir, "benchmark")))
    n_hit = decontamination.hit_words("hits")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, read back from 40 written shards of equal length."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    path = Workspace(spark, "shards").root
    sharding.write_shards(sharding.shuffle_into_shards(docs, 40), path)
    return spark.read.schema("doc_id long, text string, slot long, shard int").parquet(path).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def credential_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts of the plain kinds, and where all kinds stand."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    spans = F.col("spans")
    plain = F.filter(spans, lambda x: x["kind"].isin(*credentials.PLAIN))

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return credentials.find_credentials(docs).select(
        "doc_id", *map(count, credentials.PLAIN), F.sha2(listed(plain), 256).alias("base_sha256"), listed(spans).alias("spans"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of documents that earlier ones, or the same one before, hold as well.

    Passages of over 50 words are wanted. As they may begin and end within a clause, whose
    words aren't reported, half of that is asked of the reported part.
    """
    return repeated_lines.repeated_units(spark.read.parquet(table_path(tables_dir, "documents")), passage_words=25,
                                         marks=repeated_lines.CLAUSES)


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from six sevenths of the ids."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    held_out = _fold("doc_id", 7) == 2
    return language_model.score_texts(docs.withColumn("held_out", held_out), ~F.col("held_out"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    all_text = None  # no conversation yet; an id can be NULL

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([v], kind if i == 0 else None) for i, v in enumerate(
                (now, turns, all_text.hexdigest(), loss_chars, loss_text.hexdigest(), chars))], names)

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for part in batch.to_pylist():
            if part["part"] == 0:
                if all_text is not None:
                    yield row()
                now, turns, loss_chars, chars = part["conv_id"], 0, 0, 0
                all_text, loss_text = hashlib.sha256(), hashlib.sha256()
            chars += len(part["text"])
            masked = dict(zip(part["loss"][::2], part["loss"][1::2]))
            for turn in chat.parse(part["text"]):
                turns += 1
                all_text.update(f"{turn.role}\n{turn.text}\n".encode())
                if masked.get(turn.start) == turn.end:
                    loss_chars += len(turn.text)
                    loss_text.update(turn.text.encode())
    if all_text is not None:
        yield row()


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What formatted conversations read back as: turns, text under the loss mask, and length."""
    return chat.format_conversations(turns).mapInArrow(
        _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def compared_fingerprints(docs: DataFrame, edited: DataFrame, links: DataFrame) -> DataFrame:
    """Fingerprints of ``docs`` (doc_id, text), compared with those of ``edited`` (doc_id, text)
    and of the document that ``links`` (doc_id, next_id) names next.

    ``n_near`` counts the other documents within ``simhash.NEAR`` bits, for every fiftieth id.
    """
    work = Workspace(docs.sparkSession, "fingerprints")
    own = work.store(simhash.fingerprints(docs.select("doc_id", F.length("text").cast("long").alias("n_chars"), "text")))
    changed = simhash.fingerprints(edited.select("doc_id", F.sha2("text", 256).alias("edited_sha256"), "text"))
    counts = own.groupBy("fingerprint").agg(F.count("*").alias("n"))
    near = simhash.within_radius(own.where("doc_id % 50 = 0"), own).join(counts, "fingerprint").groupBy(
        F.col("query").alias("fingerprint")).agg((F.sum("n") - 1).alias("n_near"))
    following = own.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    rows = own.join(changed.withColumnRenamed("fingerprint", "edited_fingerprint"), "doc_id").join(
        links.join(following, "next_id").drop("next_id"), "doc_id")
    mine = F.col("fingerprint")
    return rows.join(near, "fingerprint", "left").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        simhash.likeness(mine, F.col("edited_fingerprint")).alias("near_edited"),
        simhash.likeness(mine, F.col("next_fingerprint")).alias("near_next"),
        F.when(F.col("doc_id") % 50 == 0, F.col("n_near")).alias("n_near"))


def token_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level vocabulary and a piece model cut every document, and what their links are worth."""
    aligned = token_alignment.align_tokens(
        spark.read.parquet(table_path(tables_dir, "documents")),
        token_alignment.tokenizer_file("byte_bpe_50k.json"), token_alignment.tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    return token_alignment.rate_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_overlaps", digest, "links"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the quality rules measured in every document, which failed, and whether the newest policy keeps it."""
    entries = quality_rules.ledger(spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text"))
    failed = F.col("quality.failed")
    return entries.select("doc_id", "quality.*", (~quality_rules.accepted(failed, 1)).alias("base_failed"),
                          quality_rules.accepted(failed).alias("kept"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words in every language."""
    return phrases.strongest_phrases(spark.read.parquet(table_path(tables_dir, "documents")))
