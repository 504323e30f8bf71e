"""Phrase mining against a plain count of all phrases."""

import re
from collections import Counter

import numpy as np

from cairn.llm import phrases


def counted(rows, min_count, top):
    found, sizes = {}, Counter()
    for text, lang in rows:
        counts = found.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            counts.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in found.items():
        candidates = {p: a for p, a in counts.items() if 2 <= len(p) <= 5 and a >= min_count}
        inside = {q[i:i + k] for q, a in candidates.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
                  if a >= counts[q[i:i + k]]}
        ranked = []
        for p in candidates.keys() - inside:
            score, k = min((1000 * counts[p] * sizes[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -counts[p], " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, sizes[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def test_phrases_equal_a_plain_count(spark):
    rng = np.random.default_rng(5)
    marks = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "! "]
    words = ["New", "york", "new", "CITY", "éa", "É", "the", "of", "x", "　", "#"]
    odd = [(None, "en"), ("", None), ("...", "en"), ("new york new york new york", None), ("new york", "und"), ("solo", "fr")]
    rows = [("".join(str(rng.choice(words)) + str(rng.choice(marks)) for _ in range(rng.integers(1, 90))),
             str(rng.choice(["en", "de"]))) for _ in range(150)] + odd * 4
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    for min_count, top in ((3, 2_000), (8, 7)):
        got = sorted(tuple(r) for r in phrases.strongest_phrases(docs, min_count, top=top).collect())
        assert got == counted(rows, min_count, top)


def test_no_texts_have_no_phrases(spark):
    docs = spark.createDataFrame([("a b", "en", "x")], "text string, lang string, block string")
    assert phrases.strongest_phrases(docs.limit(0)).collect() == []
    assert [tuple(r)[:4] for r in phrases.strongest_phrases(docs, 1).collect()] == [("en", 1, "a b", 1)]


def test_shared_codes_and_early_counts_change_nothing(spark, monkeypatch):
    """With a tiny filter and few held phrases, rare runs pass the filter and counts leave a task in parts."""
    rng = np.random.default_rng(6)
    rows = [(" ".join(f"w{n}" for n in rng.zipf(1.4, 60) % 500), "en") for _ in range(300)]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    monkeypatch.setattr(phrases, "FILTER_BITS", 1 << 15)
    monkeypatch.setattr(phrases, "HELD_PHRASES", 10)
    assert sorted(tuple(r) for r in phrases.strongest_phrases(docs, 5).collect()) == counted(rows, 5, 2_000)


def test_only_frequent_phrases_are_stored(spark):
    """What is kept on disk doesn't grow with the places where frequent words meet."""
    rng = np.random.default_rng(7)
    rows = [(" ".join(f"w{n}" for n in rng.integers(0, 40, 400)), "en") for _ in range(100)]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    found, sizes = phrases.frequent_phrases(docs, 100)
    assert sizes.collect() == [("en", 40_000)]
    assert {len(r.phrase.split()) for r in found.collect()} == {1}
    assert sum(len(spark.read.parquet(file).take(50)) for file in found.inputFiles()) == 41


def test_frequent_phrases_leave_few_tasks(spark):
    """Many small parts of a corpus don't each pass on every phrase."""
    docs = spark.createDataFrame([("a b c", "en")] * 80, "text string, lang string").repartition(80)
    everything = spark.sparkContext.broadcast(np.full(1 << 10, 255, np.uint8))
    rows = phrases._phrase_counts(docs, 3, everything).where("phrase = 'a b'").collect()
    assert sum(r.times for r in rows) == 80
    assert len(rows) <= phrases.TASKS_PER_CORE * spark.sparkContext.defaultParallelism
