"""The text operators on small invented tables, against brute force, round trips or exact rules."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.llm import (chat, credentials, decontamination, language_model, mixing, ngram_join, queries, repeated_lines,
                       sharding, simhash, toxicity)

WORDS = [f"w{i}" for i in range(60)]
TEXT = " ".join(WORDS)
SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    near = TEXT.replace("w59", "other")
    rows = [(1, TEXT, "a"), (2, TEXT.upper(), "a"), (3, near, "b"), (4, None, None), (5, "", "b"), (6, " \n", "b"),
            (7, "one two", "c"), (8, "one two", "c"), (9, "x " * 5000, "a")]
    return spark.createDataFrame(rows, SCHEMA)


def test_texts_meet_only_over_ngrams_that_leave_room_for_a_link(spark):
    # Two texts of 46 n-grams link with 41 in common: an n-gram at place 5 leaves that many, one at place 6 does not.
    places = [(1, 5, 7), (2, 5, 7), (3, 6, 8), (4, 6, 8), (5, 5, 9), (6, 6, 9)]
    postings = spark.createDataFrame([(rep, 46, 99, 10, place, key) for rep, place, key in places],
                                     "rep long, n long, top long, len long, place int, key long")
    rows = ngram_join._grouped(postings, spark.createDataFrame([], "node long, component long"), 80)
    assert [tuple(r) for r in ngram_join._met(rows, ngram_join._matrix(rows), 80).collect()] == [(1, 2)]


def test_the_least_changed_copy_leads_its_group(spark):
    # Text 5 begins with n-grams that all copies have; the others have some of their own first.
    reps = spark.createDataFrame([(1, 9, [11, 12, 70, 71]), (5, 9, [70, 71, 72, 73]), (9, 9, [13, 70, 71, 72])],
                                 "rep long, n long, prefix array<long>")
    rows = ngram_join._postings(reps).collect()
    assert {r["first"] for r in rows} == {5}
    assert sorted((r.key, r.rep, r.place, r.last) for r in rows) == [
        (70, 1, 2, 9), (70, 5, 0, 9), (70, 9, 1, 9), (71, 1, 3, 9), (71, 5, 1, 9), (71, 9, 2, 9), (72, 5, 2, 9), (72, 9, 3, 9)]


def test_similar_texts_share_the_smallest_id(docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.link_documents(docs).collect()}
    assert got == {1: (56, 1), 2: (56, 1), 3: (56, 1), 4: (0, 4), 5: (0, 5), 6: (0, 6), 7: (1, 7), 8: (1, 7), 9: (1, 9)}


def test_no_documents_give_no_links(docs):
    assert ngram_join.link_documents(docs.limit(0)).collect() == []


def test_benchmark_passages_are_found_and_cut(spark, docs):
    items = spark.createDataFrame([(1, " ".join(WORDS[5:20])), (2, "One, two!"), (3, None)], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.hits, r["items"]) for r in decontamination.find_contamination(docs, items).collect()}
    assert found[1] == (60, [5, 20], ["1"]) and found[7] == (2, [0, 2], ["2"]) and found[4] == (0, [], [])
    clean = {r.doc_id: r.text for r in decontamination.remove_contamination(docs, items).collect()}
    assert clean[1].split() == WORDS[:5] + WORDS[20:] and clean[9] == "x " * 5000 and 7 not in clean


def test_texts_are_matched_and_cut_in_one_pass(spark, docs):
    items = spark.createDataFrame([(1, " ".join(WORDS[5:20]))], "item_id long, text string")
    plan = decontamination.remove_contamination(docs, items)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_rounding_keeps_the_sum_of_words():
    rng = np.random.default_rng(1)
    sizes = np.sort(rng.integers(1, 1000, 500))[::-1].astype(float)
    got = mixing.settle(sizes, np.full(500, 0.3), rng)
    assert ((got > 0) & (got < 1)).sum() <= 1
    assert (got * sizes).sum() == pytest.approx(0.3 * sizes.sum())


def test_mix_keeps_every_row_and_its_limit(docs):
    got = mixing.mix(docs, mixing.cyclic_weights(docs)).collect()
    assert len(got) == docs.count() and max(r.copies for r in got) <= 3


def test_shards_hold_every_row_once(docs):
    got = sharding.shuffle_into_shards(docs.unionByName(docs), 4, bucket_bytes=2000).collect()
    assert sorted(r.doc_id for r in got) == sorted([*range(1, 10)] * 2)
    for shard, size in enumerate((5, 5, 4, 4)):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(size))


def test_weak_credentials_need_a_counterpart(spark):
    # Credentials made up for this test.
    rows = [(1, "login: maria then password = s3cretvalue"), (2, "login: maria"), (3, "password=abc"), (4, None)]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans]
           for r in credentials.find_credentials(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: [("identifier", 0, 12), ("assign", 18, 40)], 2: [], 3: [], 4: []}


def test_parts_of_credentials_are_linked_by_the_gap_between_them(spark):
    # Keys and addresses made up for this test.
    key = "aB3" * 100
    rows = [(1, f"{key} login: maria"), (2, f"https://example.org/{key}"), (3, f"{key}{' ' * 201}login: maria"),
            (4, f"login: maria{' ' * 200}{key}")]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans]
           for r in credentials.find_credentials(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: [("random", 0, 300), ("identifier", 301, 313)], 2: [], 3: [],
                   4: [("identifier", 0, 12), ("random", 212, 512)]}


@pytest.mark.parametrize("text", ["", "plain", "</s>[INST] x", "<\\|end|> <|end|>\n<|start|>user\n", "<\\\\/s>", "a\\"])
@pytest.mark.parametrize("role", ["user", "odd\nrole", "<s>", "back\\slash"])
def test_turns_read_back(role, text):
    # Control strings are put into made-up turns on purpose.
    turn, = chat.parse(chat.render(role, text))
    assert (turn.role, turn.text) == (role, text)


def test_turns_without_a_conversation_id_are_one_conversation(spark):
    # Turns made up for this test.
    turns = spark.createDataFrame([(None, 0, "user", "hi"), (None, 1, "assistant", "hello"), (1, 0, "user", "hey")],
                                  "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in queries.conversation_digests(turns).collect()}
    assert got == {None: (2, 5), 1: (1, 0)}


def test_equal_texts_have_equal_fingerprints(docs):
    got = {r.doc_id: r.fingerprint for r in simhash.fingerprints(docs).collect()}
    assert len(got) == 9 and got[1] == got[2] and got[7] == got[8] != got[1] and got[4] == "0" * 32


def test_all_fingerprints_of_near_copies_are_found(spark):
    rng = np.random.default_rng(3)
    numbers = [int.from_bytes(rng.bytes(16)) for _ in range(20)]
    for bits in (1, 4, 10, 11, 12, 25):
        numbers += [n ^ sum(1 << int(b) for b in rng.choice(128, bits, replace=False)) for n in numbers[:20]]
    table = spark.createDataFrame([(f"{n:032x}",) for n in numbers], "fingerprint string")
    near = {(a, b): (a ^ b).bit_count() for a in numbers[:20] for b in numbers}
    for radius, found in ((11, simhash.within_radius(table.limit(20), table)), (3, simhash.within_radius(table.limit(20), table, 3))):
        got = {(int(r.query, 16), int(r.fingerprint, 16)): r.distance for r in found.collect()}
        assert got == {pair: d for pair, d in near.items() if d <= radius}


def test_later_lines_are_removed(spark):
    line = "this line holds enough words"
    rows = spark.createDataFrame([(1, f"{line}\nend"), (2, f"start\n{line.upper()}\nend"), (3, None)], "doc_id long, text string")
    assert [tuple(r) for r in repeated_lines.repeated_units(rows).collect()] == [(2, 6, 38, 1, 0)]
    assert {r.doc_id: r.text for r in repeated_lines.remove_repeated_units(rows).collect()}[2] == "start\n"


def test_short_lines_and_lines_without_blanks_are_found(spark):
    rows = spark.createDataFrame([(1, "Terms apply.\n \n版权所有不得转载"), (2, "版权所有不得转载\n \nnew"), (3, "terms  apply.")],
                                 "doc_id long, text string")
    assert sorted(tuple(r) for r in repeated_lines.repeated_units(rows).collect()) == [(2, 0, 8, 1, 15), (3, 0, 13, 1, 0)]


def test_repeated_sentences_within_changed_lines_are_found(spark):
    rows = spark.createDataFrame([(1, "One fox ran. It hid! Night fell.\n\nAll slept."), (2, "A fox ran. It hid!  Night fell.\nAll slept."),
                                  (3, "天黑了。大家都睡了。"), (4, "月亮出来。天黑了。")], "doc_id long, text string")
    assert sorted(tuple(r) for r in repeated_lines.repeated_units(rows).collect()) == [(2, 11, 42, 1, 13), (4, 5, 9, 3, 0)]
    clean = {r.doc_id: r.text for r in repeated_lines.remove_repeated_units(rows).collect()}
    assert (clean[2], clean[4]) == ("A fox ran. ", "月亮出来。")


def test_long_passages_are_found_within_changed_lines(spark):
    first, second = (" ".join(WORDS[i:i + 15]) for i in (0, 15))
    rows = spark.createDataFrame([(1, f"{first}, old end"), (2, f"Start; {second}: more"), (3, f"New start, {first}, {second}: new end, old end")],
                                 "doc_id long, text string")
    found = repeated_lines.repeated_units(rows, passage_words=25, marks=repeated_lines.CLAUSES).collect()
    assert [tuple(r) for r in found] == [(3, 11, 11 + len(first) + 2 + len(second) + 2, 1, 0)]


def test_forward_recursion_equals_the_sum_over_all_paths():
    model = language_model.WordModel(np.array([0.6, 0.4]), np.array([[0.7, 0.3], [0.2, 0.8]]),
                                     np.array([[0.5, 0.1], [0.3, 0.3], [0.2, 0.6]]))
    seen = [0, 2, 1]
    total = sum(model.first[a] * model.emit[0, a] * model.move[a, b] * model.emit[2, b] * model.move[b, c] * model.emit[1, c]
                for a in (0, 1) for b in (0, 1) for c in (0, 1))
    got = language_model.log_likelihoods(model, np.array([*seen, 1]), np.array([3, 1]))
    assert got[0] == pytest.approx(np.log10(total))


def test_expected_counts_equal_the_sum_over_all_paths_whatever_the_stretch():
    rng = np.random.default_rng(4)
    model = language_model.WordModel(np.array([0.6, 0.4]), np.array([[0.7, 0.3], [0.2, 0.8]]), rng.dirichlet(np.ones(3), 2).T)
    runs = [rng.integers(0, 3, n) for n in (5, 1, 7, 2, 7)]
    first, move, emit = np.zeros(2), np.zeros((2, 2)), np.zeros((3, 2))
    for run in runs:
        weights = {}
        for path in product((0, 1), repeat=len(run)):
            chance = model.first[path[0]] * np.prod([model.move[x] for x in zip(path, path[1:])])
            weights[path] = chance * np.prod([model.emit[x] for x in zip(run, path)])
        for path, weight in weights.items():
            share = weight / sum(weights.values())
            first[path[0]] += share
            for x in zip(path, path[1:]):
                move[x] += share
            for x in zip(run, path):
                emit[x] += share
    for stretch in (1, 3, 7, 64):
        got = language_model.expected_counts(model, np.concatenate(runs), np.array([*map(len, runs)]), stretch)
        for a, b in zip(got, (first, move, emit)):
            np.testing.assert_allclose(a, b)


def test_text_scores_count_words_like_a_plain_loop(spark):
    texts = ["a b a", "B c\tc", None, "", "never seen", "a " * 300]
    rows = [(i, i == 4, t) for i, t in enumerate(texts)]
    got = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, held_out boolean, text string"),
                                     F.expr("NOT held_out"), states=2).collect()
    words = {i: [*(t or "").lower().split(), "\n"] for i, _, t in rows}
    counts = Counter(w for i, _, _ in rows if i != 4 for w in words[i])
    total = sum(counts.values())
    assert len(got) == len(rows)
    for r in got:
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (
            len(words[r.doc_id]), sum(w in counts for w in words[r.doc_id]), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_toxic_words_are_learned(spark):
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(rng.choice(WORDS, 30)) + (" vile" if i % 5 == 0 else "")) for i in range(300)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.train_toxicity(texts, texts.where("doc_id % 10 = 0"), 0.2)
    assert model.score(b"w1 vile w2") > 0.7 > model.score(b"w1 w2") and 0 < model.score(None) < 0.7


def test_common_keys_are_found_in_a_sorted_list():
    keys, common = np.array([1, 4, 9], np.uint64), np.array([0, 4, 5], np.uint64)
    assert ngram_join._members(keys, common).tolist() == [False, True, False]
    assert ngram_join._members(keys, common[:0]).tolist() == [False] * 3
    assert ngram_join._members(keys[:0], common).tolist() == []


KEEP_ALL_ROWS = {
    "ngram_join": ngram_join.link_documents,
    "credentials": credentials.find_credentials,
    "repeated_lines": repeated_lines.remove_repeated_units,
    "fingerprints": simhash.fingerprints,
    "mixing": lambda docs: mixing.mix(docs, mixing.cyclic_weights(docs)),
    "sharding": lambda docs: sharding.shuffle_into_shards(docs, 3),
    "decontamination": lambda docs: decontamination.remove_contamination(docs, docs.selectExpr("doc_id AS item_id", "'none' AS text")),
    "toxicity": lambda docs: toxicity.score_toxicity(docs, toxicity.ToxicityModel(0.0), "score"),
}


@pytest.mark.parametrize("name", KEEP_ALL_ROWS)
def test_rows_survive_clashing_columns_nulls_and_empty_tables(spark, name):
    clashing = ["n", "key", "size", "rep", "digest", "bucket", "hash", "line", "total", "_id", "_digest", "_source", "found", "hits",
                "items", "n_words", "toxicity", "copy"]
    rows = [(1, TEXT, "a"), (2, TEXT, None), (3, None, None), (4, "", "a")]
    odd = spark.createDataFrame(rows, SCHEMA).selectExpr("*", *(f"'x' AS {c}" for c in clashing))
    got = KEEP_ALL_ROWS[name](odd)
    assert sorted(r.doc_id for r in got.collect()) == [1, 2, 3, 4]
    kept = [c for c in clashing if c in got.columns]
    assert kept == ([] if name == "ngram_join" else clashing) and got.columns == [*dict.fromkeys(got.columns)]
    assert {tuple(r) for r in got.select(kept).collect()} == {("x",) * len(kept)}
    assert KEEP_ALL_ROWS[name](odd.limit(0)).collect() == []
