"""Quality rules on whole texts, kept as a ledger that several filter policies read.

Every rule is evaluated once for each document. The ledger keeps what was measured and one
bit for each rule that failed, so that a new policy, or the question what a rule is worth,
needs no second look at the texts. Everything runs as built-in SQL functions, inside the row.
"""

from __future__ import annotations

from collections.abc import Callable
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLANKS = " \t\n\x0b\x0c\r"

#: A rule fails where its condition on the measurements holds. Its place is its bit; new rules are added at the end.
RULES: dict[str, Callable[[SimpleNamespace], Column]] = {
    "few_words": lambda m: m.n_words < 50,
    "repeated_runs": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "word_length": lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 12 * m.n_words),
    "symbols": lambda m: 10 * m.n_symbols > m.n_words,
    "repeated_lines": lambda m: 10 * m.n_dup_lines > 5 * m.n_lines,
    "shouting": lambda m: 10 * m.n_shouted > 3 * m.n_words,
    "exclamations": lambda m: 10 * m.n_exclamations > 3 * m.n_words,
}

#: Rules that reject a document, by version. A published version stays as it is.
POLICIES = {
    1: ("few_words", "repeated_runs"),
    2: tuple(RULES),
}


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, also where functions of array elements use it."""
    return F.transform(F.array(value), body)[0]


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _words_in_repeated_runs(words: Column, width: int = 3) -> Column:
    """Number of words in runs of ``width`` words that occur twice or more."""
    runs = _bound(words, lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - (width - 1), F.lit(0))),
        lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, width)))))

    def places(sorted_runs: Column) -> Column:
        """Where runs stand that equal a neighbour in the order of their hashes."""
        same = F.filter(sorted_runs, lambda x, i: (x["run"] == F.get(sorted_runs, i - 1)["run"]) | (
            x["run"] == F.get(sorted_runs, i + 1)["run"]))
        return F.sort_array(F.transform(same, lambda x: x["at"]))

    def covered(starts: Column) -> Column:
        nothing = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(starts, nothing, lambda s, at: F.struct(
            (s["n"] + at + width - F.greatest(at, s["end"])).alias("n"), (at + width).alias("end")), lambda s: s["n"])

    def count(r: Column) -> Column:
        ordered = F.sort_array(F.transform(r, lambda x, i: F.struct(x.alias("run"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(_bound(ordered, places)))

    return _bound(runs, count).cast("long")


def _measured(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(_BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_BLANKS)) != "")
    return F.struct(
        _bound(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n"), F.length(F.array_join(w, "")).cast("long").alias("chars"),
            _words_in_repeated_runs(w).alias("repeated"))).alias("words"),
        _bound(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast(
            "long").alias("repeated"))).alias("lines"),
        _count(text, r"[#*$%&|<>]").alias("n_symbols"),
        _count(text, "!").alias("n_exclamations"),
        _count(text, r"\p{Lu}{2,}").alias("n_shouted"))


def _entry(m: Column) -> Column:
    values = {
        "n_words": m["words"]["n"], "word_chars": m["words"]["chars"], "n_lines": m["lines"]["n"], "n_dup_lines": m["lines"]["repeated"],
        "n_repeat_words": m["words"]["repeated"], "n_symbols": m["n_symbols"], "n_exclamations": m["n_exclamations"],
        "n_shouted": m["n_shouted"],
    }
    bits = (F.when(fails(SimpleNamespace(**values)), 1 << bit).otherwise(0).cast("long") for bit, fails in enumerate(RULES.values()))
    return F.struct(*(value.alias(name) for name, value in values.items()), sum(bits, F.lit(0).cast("long")).alias("failed"))


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``docs`` with ``quality`` in place of the text: what was measured, and the rules that failed.

    ``quality`` is a struct: n_words (between blanks), word_chars (characters in them), n_lines (with a
    word), n_dup_lines (equal to an earlier one), n_repeat_words (in runs of three words found twice or
    more), n_symbols (of ``#*$%&|<>``), n_exclamations, n_shouted (runs of capital letters) and failed,
    whose bit i is set if rule i of ``RULES`` failed. NULL counts as an empty text. Every row is kept,
    repeated ones included; an existing column ``quality`` is replaced, all others stay.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "quality")]
    return docs.select(*others, _bound(_measured(F.coalesce(F.col(text), F.lit(""))), _entry).alias("quality"))


def mask(rules: tuple[str, ...]) -> int:
    """The bits of these rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def accepted(failed: Column, version: int = max(POLICIES)) -> Column:
    """Whether a policy keeps a document, by the bits of the rules it failed."""
    return failed.bitwiseAND(F.lit(mask(POLICIES[version]))) == 0


def ablation(entries: DataFrame, version: int = max(POLICIES)) -> DataFrame:
    """What each rule of a policy is worth over a ledger: (rule, failing, only_rule, kept_without).

    ``failing`` documents fail the rule, ``only_rule`` of them fail no other rule of the policy, and
    ``kept_without`` would stay if the policy lacked the rule. Documents are first counted by their
    bits, so at most one row for each combination of rules is shuffled. An empty ledger gives zeros.
    """
    policy = F.lit(mask(POLICIES[version]))
    by_bits = entries.groupBy(F.col("quality.failed").bitwiseAND(policy).alias("failed")).agg(F.count("*").alias("n"))
    bits = {rule: F.lit(mask((rule,))) for rule in POLICIES[version]}

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    failed = F.col("failed")
    sums = by_bits.agg(*(F.struct(
        F.lit(rule).alias("rule"), total(failed.bitwiseAND(bit) != 0).alias("failing"), total(failed == bit).alias("only_rule"),
        total(failed.bitwiseAND(F.bitwise_not(bit)) == 0).alias("kept_without")).alias(rule) for rule, bit in bits.items()))
    return sums.select(F.inline(F.array(*bits)))
