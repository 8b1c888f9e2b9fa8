"""Token counts against the tokenizer's own, on random texts."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

from tidemark.llm import token_counts
from tidemark.llm.words import text_groups

PARTS = ["a", "b", " ", "  ", "\n", "'s", "1", "!", "é", "<|endoftext|>", "\x85", "　", "—", "word ", " the", "\r\n", "漢", "😀", '"']


@pytest.fixture(scope="module")
def definition():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_pieces_and_chunks_count_like_whole_texts(definition):
    tokenizer, draw = token_counts.load_tokenizer(definition), random.Random(1)
    for _ in range(400):
        texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 60))) for _ in range(5)]
        want = [len(one) for one in tokenizer.encode_batch(texts, add_special_tokens=False)]
        pieces = [n for group in text_groups(pa.array(texts), 60) for n in token_counts._count_group(tokenizer, group, {})]
        assert pieces == want
        assert [token_counts.count_long_text(tokenizer, text, draw.randint(1, 20), draw.randint(1, 6)) for text in texts] == want


def test_long_null_and_empty_texts(spark, definition):
    texts = [None, "", "one two", "many words " * 9000, "x" * 60_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = token_counts.load_tokenizer(definition)
    want = [len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts]
    assert [row["n_tokens"] for row in token_counts.token_counts(rows, definition).orderBy("doc_id").collect()] == want
