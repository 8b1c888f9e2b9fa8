"""Aligned tokens against a plain version that compares all tokens of a text."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from tidemark.llm import token_alignment
from tidemark.session import work_dir

PARTS = ["a", "b", " ", "  ", "\n", "'s", "12", "!", "é", "<|endoftext|>", "<s>", "\x85", "\xa0", "　", "—", "word ", " the", "\r\n", "漢", "😀", " Überzeugung", "\t", "\x00", "<0x41>"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as first, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as second:
        return first.read(), second.read()


def plain_alignment(texts, files):
    tokenizers = token_alignment.Tokenizers(*files)
    found, counts = [], Counter()
    for text in texts:
        encoded = tokenizers.encode(" " + text) if text else None
        if encoded is None:
            found.append(None)
            continue
        spans = []
        for ids, table in zip(encoded, (tokenizers.first_bytes, tokenizers.second_bytes)):
            at, side = 0, []
            for one in ids:
                side.append((at, at + len(table[one]), one))
                at = side[-1][1]
            spans.append(side)
        a, b = spans
        links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
        counts.update(links)
        groups, low = [], 0
        for end in sorted({x[1] for x in a} & {y[1] for y in b}):
            groups.append("|".join(",".join(str(t[2]) for t in side if low <= t[0] < end) for side in spans))
            low = end
        found.append((len(a), len(b), groups, links))
    best = {}
    for (_, second), times in counts.items():
        best[second] = max(times, best.get(second, 0))
    rows = []
    for one in found:
        if one is None:
            rows.append((0, 0, 0, 0, 0, 0, ""))
        else:
            a, b, groups, links = one
            n_best = sum(counts[link] == best[link[1]] for link in links)
            rows.append((a, b, len(groups), len(links), n_best, sum(counts[link] for link in links), ";".join(groups)))
    return rows


def test_alignment_equals_comparing_all_tokens(spark, files):
    draw = random.Random(5)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(1, 40))) for _ in range(150)]
    texts += [None, "", " ", "with ▁ inside", "one two", "one two", "x" * 3000, "many words " * 500]
    rows = [(i, text, -1) for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_a long").repartition(3)
    want = plain_alignment(texts, files)
    found = token_alignment.align_tokens(table, *files, f"{work_dir(spark, 'align')}/blocks").orderBy("doc_id").collect()
    assert [tuple(row) for row in found] == [(i, *row) for i, row in enumerate(want)]
    assert want[-5][:3] == (0, 0, 0) and sum(row[0] > 0 for row in want) > 100
    digests = token_alignment.align_tokens(table, *files, f"{work_dir(spark, 'align')}/blocks", digest=True).orderBy("doc_id").collect()
    assert [row.groups for row in digests] == [hashlib.sha256(row[-1].encode()).hexdigest() if row[-1] else "" for row in want]


def test_no_documents(spark, files):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokens(table, *files, f"{work_dir(spark, 'align')}/blocks").collect() == []
