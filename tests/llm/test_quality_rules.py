"""Quality measurements against plain Python, policies and ablations."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.llm import quality_rules


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(lines), len(lines) - len(set(lines)), len(repeated),
            len(re.findall(r"[#*$%&|<>]", text)), text.count("!"))


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(4)
    words = ["a", "be", "#tag", "é|é", "𝒳𝒳", "SHOUT!!", " ", "x" * 30]
    made = ["".join(str(rng.choice(words)) + str(rng.choice([" ", " ", "\n", "\t", "\r\n", "\x0b"])) for _ in range(n))
            for n in rng.integers(0, 60, 120)]
    return [*made, None, "", " \n ", "one", "a b", "a b c a b c", "a a a a", "a\na\n a\na ", "same words " * 3000]


def test_measurements_equal_plain_python(spark, texts):
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    entries = {r.doc_id: r.quality for r in quality_rules.ledger(docs).collect()}
    names = ("n_words", "word_chars", "n_lines", "n_dup_lines", "n_repeat_words", "n_symbols", "n_exclamations")
    assert {i: tuple(entries[i][n] for n in names) for i in entries} == {i: measured(t) for i, t in enumerate(texts)}


def test_policies_and_ablation_read_the_bits(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame(
        [(1, clean), (2, "short"), (3, "again and " * 50), (4, clean.replace(" ", " | ")), (5, "#"), (5, "#"), (6, None)],
        "doc_id long, text string")
    entries = quality_rules.ledger(docs)
    failed = F.col("quality.failed")
    kept = {v: sorted(r.doc_id for r in entries.where(quality_rules.accepted(failed, v)).collect()) for v in (1, 2)}
    assert kept == {1: [1, 4], 2: [1]}
    worth = {r.rule: (r.failing, r.only_rule, r.kept_without) for r in quality_rules.ablation(entries).collect()}
    assert worth["few_words"] == (4, 2, 3) and worth["repeated_runs"] == (1, 1, 2) and worth["symbols"] == (3, 1, 2)
    assert {tuple(r)[1:] for r in quality_rules.ablation(entries.limit(0)).collect()} == {(0, 0, 0)}


def test_other_columns_stay(spark):
    docs = spark.createDataFrame([(1, "a", "x", "y", "z")], "doc_id long, text string, failed string, n_words string, quality string")
    row, = quality_rules.ledger(docs).collect()
    assert (row.failed, row.n_words, row.quality.n_words) == ("x", "y", 1)
