"""Token alignment against sets of token ends and a plain count of links."""

import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cairn.llm import token_alignment

TEXTS = [None, "", " ", "Hello, world!", "hello  world\n\n", "<|endoftext|> </s><s>", "naïve 𝒳 日本語\t\x00", "a▁b", "ﬁ Å é",
         "Hello, world!", "x" * 3000, "the cat and the hat " * 40, "l'été 1999: 3.14 %% ñandú", "​ \r\n"]


@pytest.fixture(scope="module")
def files():
    return [token_alignment.tokenizer_file(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def token_ends(files):
    """For a text, the ids of both tokenizers by the byte where each token ends."""
    bpe, model = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    bpe.encode_special_tokens = True
    first = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in first} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in first)}

    def piece(i):
        text = model.id_to_piece(i)
        return bytes.fromhex(text[3:5]) if re.fullmatch("<0x..>", text) else text.replace("▁", " ").encode()

    def ends(text):
        out = []
        for ids, spelt in ((bpe.encode(f" {text}", add_special_tokens=False).ids, lambda i: bytes(letters[c] for c in bpe.id_to_token(i))),
                           (model.encode(text), piece)):
            if b"".join(map(spelt, ids)) != f" {text}".encode():
                return {}, {}
            out.append(dict(zip(np.cumsum([len(spelt(i)) for i in ids]).tolist(), ids)))
        return out

    return lambda text: ends(text) if text else ({}, {})


def test_groups_and_links_equal_a_plain_count(spark, files):
    docs = spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string")
    aligned = token_alignment.align_tokens(docs, *files)
    groups = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.groups) for r in aligned.collect()}
    rated = {r.doc_id: (r.n_links, r.n_best, r.count_sum) for r in token_alignment.rate_links(aligned).collect()}

    ends, links = token_ends(files), {}
    for i, text in enumerate(TEXTS):
        a, b = ends(text)
        cuts, written = sorted(a.keys() & b.keys()), []
        for low, high in zip([0, *cuts], cuts):
            written.append("|".join(",".join(str(t) for end, t in side.items() if low < end <= high) for side in (a, b)))
        assert groups[i] == (len(a), len(b), len(cuts), ";".join(written))
        links[i] = [(a[end], b[end]) for end in cuts]
    counts = Counter(link for found in links.values() for link in found)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    assert groups[7] == (0, 0, 0, "") and groups[3] != (0, 0, 0, "")  # the piece model writes U+2581 as a space
    assert rated == {i: (len(found), sum(counts[x] == most[x[1]] for x in found), sum(counts[x] for x in found))
                     for i, found in links.items()}


def test_overlapping_tokens_are_paired_within_groups():
    a_ends, b_ends = np.array([2, 5, 6, 9]), np.array([1, 5, 7, 8, 9])
    in_a, in_b = token_alignment.groups_of(a_ends, b_ends)
    assert (in_a.tolist(), in_b.tolist()) == ([0, 0, 1, 1], [0, 0, 1, 1, 1])
    assert [*zip(*(x.tolist() for x in token_alignment.overlaps(a_ends, b_ends)))] == [
        (0, 0), (0, 1), (1, 1), (2, 2), (3, 2), (3, 3), (3, 4)]


def test_empty_tables_and_other_columns(spark, files):
    docs = spark.createDataFrame([(1, "a b", "x", "y")], "doc_id long, text string, row string, links string")
    aligned = token_alignment.align_tokens(docs, *files)
    assert token_alignment.rate_links(aligned.limit(0)).collect() == []
    assert token_alignment.rate_links(aligned).first().n_links == 2
