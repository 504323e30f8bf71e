"""Finding and removing benchmark items that leaked into training documents.

The normalised items of a benchmark become one generalised suffix automaton over words: a
graph whose paths are exactly the word runs that occur in some item. Documents stream
through it word by word while it keeps the length of the longest run that ends at the
current word. A run of ``window`` words, or a whole shorter item, is a match.

A benchmark is a stated set of queries. It is read in blocks of bounded size, with one
automaton and one pass over the documents for each, so no task holds more than a block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.storage import Workspace, unused
from cairn.session import ship_package

BLOCK_WORDS = 500_000  # words of one automaton, some 300 MB in a task at most
_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_NORMAL = bytes.maketrans(_SEPARATORS + bytes(range(0x41, 0x5B)), b" " * len(_SEPARATORS) + bytes(range(0x61, 0x7B)))


def normal_words(text: bytes | None) -> list[bytes]:
    """Runs of digits, letters (A-Z lower-cased) and non-ASCII characters; none for NULL."""
    return text.translate(_NORMAL).split() if text else []


class ItemAutomaton:
    """Generalised suffix automaton of items, each a list of words."""

    def __init__(self, window: int):
        self.window = window
        self.shortest = 0  # words of the shortest match
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.items: dict[int, dict[int, set]] = {}  # by state and words of the match
        self._added: list[tuple] = []

    def add(self, item_id: object, words: list[bytes]) -> None:
        """Adds an item; one without words matches nothing."""
        if not words:
            return
        size = min(self.window, len(words))
        self.shortest = min(self.shortest or size, size)
        ids = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]
        state = 0
        for word in ids:
            state = self._extend(state, word)
        self._added.append((item_id, ids, size))

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state({}, 0, self.length[last] + 1)
        at = last
        while at != -1 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at != -1:
            target = self.next[at][word]
            self.link[new] = target if self.length[target] == self.length[at] + 1 else self._split(at, word, target)
        return new

    def _split(self, at: int, word: int, target: int) -> int:
        """A state for the runs of ``target`` that are short enough to follow ``at``."""
        copy = self._state(dict(self.next[target]), self.link[target], self.length[at] + 1)
        self.link[target] = copy
        while at != -1 and self.next[at].get(word) == target:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _state(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def finish(self) -> ItemAutomaton:
        """Notes at each window's state the items that hold the window, and its length."""
        for item_id, ids, size in self._added:
            for _, state, length in self._walk(ids):
                if length >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    self.items.setdefault(state, {}).setdefault(size, set()).add(item_id)
        self._added = []
        return self

    def _walk(self, ids: list[int | None]) -> Iterator[tuple[int, int, int]]:
        """After each word: its place, the state and the length of the longest run ending there."""
        state = length = 0
        for place, word in enumerate(ids):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield place, state, length

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Merged (first, past last) places of matching words, and the items that match."""
        ids = list(map(self.vocabulary.get, words))
        spans: list[tuple[int, int]] = []
        found: set = set()
        start = 0
        for stop in [*(i for i, w in enumerate(ids) if w is None), len(ids)]:
            if stop - start >= self.shortest > 0:
                self._match_run(ids[start:stop], start, spans, found)
            start = stop + 1
        return spans, found

    def _match_run(self, ids: list[int], offset: int, spans: list[tuple[int, int]], found: set) -> None:
        for place, state, length in self._walk(ids):
            longest = 0
            while length >= self.shortest:
                for size, items in self.items.get(state, {}).items():
                    if size <= length:
                        longest = max(longest, size)
                        found |= items
                state = self.link[state]
                length = self.length[state]
            if longest:
                first, last = offset + place + 1 - longest, offset + place + 1
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append((first, last))


def item_blocks(items: DataFrame, window: int) -> Iterator[ItemAutomaton]:
    """Automata over ``items`` (item_id, text), each of at most BLOCK_WORDS words or one item."""
    block, size = ItemAutomaton(window), 0
    for item in items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        words = normal_words(item.text)
        if size and size + len(words) > BLOCK_WORDS:
            yield block.finish()
            block, size = ItemAutomaton(window), 0
        block.add(item.item_id, words)
        size += len(words)
    yield block.finish()


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _matched(docs: DataFrame, items: DataFrame, window: int, column: str, max_coverage: float = 0) -> DataFrame:
    """``docs`` with what ``find_contamination`` finds, as one struct in the new ``column``.

    The struct also has the text ``rest`` that is left without the hits, if there are any and they
    cover at most ``max_coverage`` of the words.
    """
    spark = docs.sparkSession
    ship_package(spark)
    found = docs.withColumn(column, F.lit(None).cast("struct<n_words: long, hits: array<long>, items: array<string>, rest: string>"))
    work = Workspace(spark, "contamination")
    for number, automaton in enumerate(item_blocks(items, window)):
        shared = spark.sparkContext.broadcast(automaton)

        @F.pandas_udf("n_words long, hits array<long>, items array<string>, rest string")
        def match(texts: pd.Series, hits: pd.Series, ids: pd.Series) -> pd.DataFrame:
            rows = []
            for text, before, known in zip(texts, hits, ids):
                words = normal_words(text)
                spans, matched = shared.value.matches(words)
                if before is not None and len(before):
                    spans = _merged([*spans, *zip(before[::2].tolist(), before[1::2].tolist())])
                known = () if known is None else known
                places = [x for span in spans for x in span]
                cut = 0 < sum(last - first for first, last in spans) <= len(words) * max_coverage
                rows.append((len(words), places, sorted({x or "" for x in matched} | {*known}), cut_words(text, places).decode() if cut else None))
            return pd.DataFrame(rows, columns=["n_words", "hits", "items", "rest"])

        if number:  # Stored in between, so that a task holds one automaton at a time.
            found = work.store(found)
        # Spark repeats a deterministic function for a filter on its result, with a second Python worker in each task.
        found = found.withColumn(column, match.asNondeterministic()(F.col("text").cast("binary"), f"{column}.hits", f"{column}.items"))
    return found


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Adds to each row of ``docs`` its ``n_words``, the ``hits`` and the ``items`` found in ``text``.

    ``hits`` are the places of matching words, as flat pairs of first and past-last place;
    ``items`` are sorted item ids as text. NULL and blank texts have no words. Existing
    columns of these names are replaced. Items with a NULL id match as the id ``''``.
    """
    kept = docs.drop("n_words", "hits", "items")
    column = unused(kept, "found")
    return _matched(kept, items, window, column).select(*kept.columns, *(f"{column}.{c}" for c in ("n_words", "hits", "items")))


def hit_words(hits: str) -> Column:
    """Number of words in flat pairs of first and past-last places."""
    return F.aggregate(hits, F.lit(0).cast("long"), lambda total, place: place - total)


def cut_words(text: bytes, hits: list[int]) -> bytes:
    """The text without the words at these places and what stands between them."""
    places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(_NORMAL))]
    kept, at = [], 0
    for first, last in zip(hits[::2], hits[1::2]):
        kept.append(text[at : places[first][0]])
        at = places[last - 1][1]
    return b"".join([*kept, text[at:]])


def remove_contamination(docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without the passages of ``text`` that match an item for ``window`` words or more.

    Documents with more than ``max_coverage`` of their words in such passages are dropped.
    All others keep their columns; texts without a match stay as they are.
    """
    column = unused(docs, "found")
    found = _matched(docs, items, window, column, max_coverage)
    rest = F.col(f"{column}.rest")
    kept = found.where((F.size(f"{column}.hits") == 0) | rest.isNotNull())
    return kept.withColumn("text", F.coalesce(rest, "text")).select(docs.columns)
