"""The stages from documents to shards, on small invented tables with odd rows."""

import numpy as np
import pytest

import corpus_pipeline

CLASHING = ["_id", "found", "copy", "copies", "items", "hits", "n_words", "toxicity", "number", "row", "_number"]
LEAK = " ".join(f"exam{i}" for i in range(12))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rng = np.random.default_rng(6)
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 5000, 40)) for _ in range(300)]
    rows = [(i, t + (" vile slur" if i % 5 == 0 else ""), "abc"[i % 3]) for i, t in enumerate(texts)]
    rows += [(1001, texts[1], "a"), (None, texts[2], "b"), (3, texts[3], "a"), (4, texts[6] + " " + LEAK, None), (1002, None, "a"),
             (1003, "", None), (1003, "", None), (1004, LEAK, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.selectExpr("*", *(f"'{c}' AS {c}" for c in CLASHING)).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", LEAK)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_acts_and_keeps_every_column(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        kept[name] = stage(spark, docs, tables)
        added = ["shard", "slot"] if name == "sharding" else []
        assert kept[name].columns == docs.columns + added
        assert {tuple(r) for r in kept[name].select(CLASHING).distinct().collect()} == {tuple(CLASHING)}
    texts = {name: [r.text for r in df.select("text").collect()] for name, df in kept.items()}
    assert not [t for t in texts["toxicity"] if t and "vile" in t] and len(texts["toxicity"]) == docs.count() - 60
    with_text = [r.text for r in docs.collect() if r.text]
    assert sorted(t for t in texts["near_duplicates"] if t) == sorted({*with_text})
    assert texts["near_duplicates"].count("") == 2 and texts["near_duplicates"].count(None) == 1
    assert not [t for t in texts["decontamination"] if t and "exam" in t] and len(texts["decontamination"]) == docs.count() - 1
    assert max(texts["mixing"].count(t) for t in {*with_text}) > 1
    assert len(texts["sharding"]) == docs.count()


def test_no_documents_give_no_shards(spark, tables, tmp_path):
    spark.read.parquet(f"{tables}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
