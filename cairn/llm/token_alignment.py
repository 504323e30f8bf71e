"""Alignment of the tokens that two tokenizers make of the same text.

Tokens are intervals of bytes. Those of both tokenizers are sorted by start, and a group ends
where the next start reaches everything seen so far: the smallest stretches that both cut
alike. Within a group, overlapping tokens are paired. Pairs that also end together are links;
how often a link occurs in the whole corpus tells how well one token stands for the other.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cairn.llm.storage import Workspace
from cairn.llm.words import pieces
from cairn.operators.lookup import bounded_broadcast
from cairn.session import ship_package

#: How byte-level vocabularies of this kind split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_COLUMNS = ["n_a long", "n_b long", "n_groups long", "n_overlaps long", "groups string", "links array<struct<a:int,b:int,n:int>>"]


class _Vocabulary:
    """An encoder with the bytes of every token."""

    def __init__(self, encode: Callable[[str], np.ndarray], token_bytes: list[bytes]):
        self.encode = encode
        self.bytes = np.array([*token_bytes, None], object)[:-1]
        self.sizes = np.array([len(b) for b in token_bytes])

    def covers(self, ids: np.ndarray, text: bytes) -> bool:
        """Whether the tokens' bytes are those of the text."""
        return int(self.sizes[ids].sum()) == len(text) and b"".join(self.bytes[ids].tolist()) == text


def _byte_level(file: bytes) -> _Vocabulary:
    """A byte-level BPE vocabulary, whose entries write every byte as one printable character."""
    held = json.loads(file)
    special = {token["content"] for token in held["added_tokens"]}
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted({*range(256)} - {*plain})
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(map(byte_of.__getitem__, entry)): i for entry, i in held["model"]["vocab"].items() if entry not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    token_bytes = [b""] * (max(ranks.values(), default=0) + 1)
    for token, i in ranks.items():
        token_bytes[i] = token
    return _Vocabulary(lambda text: encoding.encode_to_numpy(text, disallowed_special=()).astype(np.int64), token_bytes)


def _word_pieces(file: bytes) -> _Vocabulary:
    """A sentencepiece model with byte fallback; it puts a space before the text."""
    model = sentencepiece.SentencePieceProcessor(model_proto=file)
    token_bytes = [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
                   else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]
    return _Vocabulary(lambda text: np.array(model.encode(text, num_threads=1), np.int64), token_bytes)


@lru_cache(maxsize=1)
def _vocabularies(a: bytes, b: bytes) -> tuple[_Vocabulary, _Vocabulary, np.ndarray]:
    """Both vocabularies, and how a token is written: its id and what follows, first for A, then for B."""
    first, second = _byte_level(a), _word_pieces(b)
    written = [f"{i}{mark}" for size, marks in ((len(first.bytes), ",|"), (len(second.bytes), ",;"))
               for mark in marks for i in range(size)]
    return first, second, np.array(written, object)


def groups_of(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the group of every A and every B token, from where they end; both cover the same bytes."""
    ends = np.concatenate([a_ends, b_ends])
    starts = np.concatenate([[0], a_ends[:-1], [0], b_ends[:-1]])
    order = np.lexsort((starts,))
    reached = np.maximum.accumulate(ends[order])
    group = np.empty(len(ends), np.int64)
    group[order] = np.concatenate([[0], np.cumsum(starts[order][1:] >= reached[:-1])])
    return group[: len(a_ends)], group[len(a_ends):]


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of an A and a B token that share bytes."""
    first = np.searchsorted(b_ends, np.concatenate([[0], a_ends[:-1]]), "right")
    last = np.searchsorted(b_ends, a_ends, "left")
    n = last - first + 1
    at = np.repeat(np.arange(len(a_ends)), n)
    return at, np.arange(len(at)) - np.repeat(np.cumsum(n) - n, n) + first[at]


def _last_of_group(group: np.ndarray) -> np.ndarray:
    return np.append(group[1:] != group[:-1], True)


def _written(a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray, written: np.ndarray, sizes: tuple[int, int]) -> str:
    """The groups as ``a1,a2|b1;a3|b2,b3``."""
    b_before = np.concatenate([[0], np.cumsum(np.bincount(in_b))])  # number of B tokens before each group
    place_a = np.arange(len(a)) + b_before[in_a]
    entries = np.empty(len(a) + len(b), np.int64)
    entries[place_a] = a + sizes[0] * _last_of_group(in_a)
    rest = np.ones(len(entries), bool)
    rest[place_a] = False
    entries[rest] = b + 2 * sizes[0] + sizes[1] * _last_of_group(in_b)
    return "".join(written[entries].tolist())[:-1]


def _aligner(a_file, b_file) -> Callable:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second, written = _vocabularies(a_file.value, b_file.value)
        sizes = len(first.bytes), len(second.bytes)
        for batch in pieces(batches):
            counts, texts, linked = np.zeros((4, batch.num_rows), np.int64), [""] * batch.num_rows, []
            offsets = np.zeros(batch.num_rows + 1, np.int32)
            for row, value in enumerate(batch.column("text")):
                text = value.as_py()
                if not text:
                    continue
                covered, a, b = b" " + text.encode(), first.encode(f" {text}"), second.encode(text)
                if first.covers(a, covered) and second.covers(b, covered):
                    a_ends, b_ends = np.cumsum(first.sizes[a]), np.cumsum(second.sizes[b])
                    in_a, in_b = groups_of(a_ends, b_ends)
                    i, j = overlaps(a_ends, b_ends)
                    together = a_ends[i] == b_ends[j]
                    pairs, n = np.unique(a[i[together]] << 32 | b[j[together]], return_counts=True)
                    counts[:, row] = len(a), len(b), in_a[-1] + 1, len(i)
                    texts[row] = _written(a, b, in_a, in_b, written, sizes)
                    linked.append((pairs >> 32, pairs & 0xFFFFFFFF, n))
                    offsets[row + 1] = len(pairs)
            columns = (np.concatenate(x).astype(np.int32) for x in zip(*linked)) if linked else [np.empty(0, np.int32)] * 3
            links = pa.StructArray.from_arrays([pa.array(c) for c in columns], names=["a", "b", "n"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, counts), pa.array(texts, pa.string()),
                 pa.ListArray.from_arrays(pa.array(np.cumsum(offsets, dtype=np.int32)), links)],
                ["doc_id", *(c.split()[0] for c in _COLUMNS)])

    return align


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """How two tokenizers cut every text of ``docs`` (doc_id, text).

    ``byte_level_file`` is a byte-level BPE vocabulary (A, JSON) and ``piece_file`` a sentencepiece
    model (B). The driver reads both, executors need no copy. Control strings are plain text. One
    row for each row of ``docs``: doc_id, n_a and n_b tokens, n_groups, n_overlaps (pairs of tokens
    that share bytes), groups (ids as ``a1,a2|b1;a3|b2,b3``) and links (a, b, n: pairs of ids that
    end together, and how often). NULL and empty texts, and texts that either tokenizer changes
    (as by replacing characters), have no tokens: zeros, '' and no links.
    """
    ship_package(docs.sparkSession)
    files = [docs.sparkSession.sparkContext.broadcast(Path(f).read_bytes()) for f in (byte_level_file, piece_file)]
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(", ".join(_COLUMNS))])
    return docs.select("doc_id", "text").mapInArrow(_aligner(*files), schema)


def rate_links(aligned: DataFrame) -> DataFrame:
    """The columns of ``aligned`` with, in place of its links, what they are worth in the whole corpus.

    n_links counts a row's links, n_best those whose pair of ids is the most frequent one of its B
    id (ties included), and count_sum adds up how often each link's pair occurs in all rows.
    """
    work = Workspace(aligned.sparkSession, "token-links")
    added = ("n_links", "n_best", "count_sum")
    others = [F.col(f"`{c}`") for c in aligned.columns if c not in ("links", *added)]
    rows = work.store(aligned.select(F.monotonically_increasing_id().alias("row"), F.struct(*others).alias("kept"), "links"))
    links = rows.select("row", F.inline("links"))
    counts = links.groupBy("a", "b").agg(F.sum("n").alias("count"))
    counts = work.store(counts)
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    rated = work.store(counts.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best")))
    sums = links.join(bounded_broadcast(rated), ["a", "b"]).groupBy("row").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    return rows.join(sums, "row", "left").select("kept.*", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in added))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
