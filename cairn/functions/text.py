"""Text expressions: repeatable random keys and the extractive summarizer.

The summarizer picks a text's most representative sentences by word frequency
(Luhn, 1958). Sentences are the maximal runs of characters other than ``.``,
``!``, ``?`` and newline, each with the one ``.``, ``!`` or ``?`` that follows
it, stripped of outer white space; empty ones are dropped. Words are maximal
runs of four or more Unicode letters, lower-cased. A word's count is its number
of occurrences in the whole text and a sentence scores the sum of the counts of
its word occurrences. The best ``k`` sentences (ties to the earlier one) are
joined by one space in their original order; no sentence gives ``''`` and NULL
gives NULL.

Scoring needs a per-text word histogram. Built from Spark's array functions it
costs time quadratic in the text length, and built with ``explode`` it shuffles
one row per word; a vectorized pandas UDF does it in one linear pass per text
inside the task that already holds the row, so that is the path used here.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

SENTENCE_PATTERN = r"[^.!?\n]+[.!?]?"
WORD_PATTERN = r"\p{L}{4,}"

_SENTENCE = regex.compile(SENTENCE_PATTERN)
_WORD = regex.compile(WORD_PATTERN)


def summarize_text(text: str | None, k: int = 2) -> str | None:
    """The ``k`` best sentences of one text, in original order."""
    if text is None:
        return None
    sentences = [s for s in (m.group(0).strip() for m in _SENTENCE.finditer(text)) if s]
    if not sentences:
        return ""
    counts = Counter(w.lower() for w in _WORD.findall(text))
    scores = [sum(counts[w.lower()] for w in _WORD.findall(s)) for s in sentences]
    best = sorted(range(len(sentences)), key=lambda i: (-scores[i], i))[:k]
    return " ".join(sentences[i] for i in sorted(best))


@F.pandas_udf(StringType())
def _two_sentence_summary(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: summarize_text(None if pd.isna(t) else t, 2), na_action=None).astype(object)


def extractive_summary(c) -> Column:
    """Two-sentence extractive summary of a text column (Arrow-batched)."""
    from pyspark.sql import SparkSession

    from cairn.session import ship_package

    ship_package(SparkSession.active())
    return _two_sentence_summary(F.col(c) if isinstance(c, str) else c)


def random_key(seed: int, *cols) -> Column:
    """A repeatable pseudo-random 64-bit sort key from a seed and row values.

    It depends only on the values, never on partitioning or arrival order, so a
    sample drawn by ordering on it is the same however the input is split.
    """
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
