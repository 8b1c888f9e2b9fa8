"""The attention model's slopes, what it learns, and odd texts. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tidemark.llm import passage_quality as quality
from tidemark.llm.words import text_groups


def encoded(texts):
    parts = [quality.encode_passages(group) for group in text_groups(pa.array(texts, pa.string()), 3000)]
    return np.concatenate([part[0] for part in parts]), np.concatenate([part[1] for part in parts])


def made_up_texts(seed, count):
    """Texts of which the poor ones have one passage of shouting among good ones."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(300)]
    texts, labels = [], []
    for i in range(count):
        passages = [" ".join(draw.choices(words, k=50)) + "." for _ in range(draw.randint(2, 9))]
        if i % 3 == 0:
            passages[draw.randrange(len(passages))] = " ".join(draw.choices(words, k=50)).upper().replace(" ", "!! ")
        texts.append("\n".join(passages))
        labels.append(int(i % 3 != 0))
    return texts, labels


def test_slopes_equal_small_differences():
    features, counts = encoded(made_up_texts(1, 6)[0])
    label, draw = np.array([0.0, 1, 1, 0, 1, 1]), np.random.default_rng(2)
    shapes = (quality.FEATURES + 1, 5), (5, 5), (5, 5), (5,), (6,)
    model = quality.Model(*(draw.normal(0, 0.5, shape) for shape in shapes))

    def loss(model):
        found = model.forward(features.astype(float), counts)[0]
        return -np.mean(label * np.log(found) + (1 - label) * np.log(1 - found))

    for i, slope in enumerate(model.slopes(features.astype(float), counts, label)):
        for place in [tuple(draw.integers(0, size) for size in slope.shape) for _ in range(8)]:
            values = []
            for step in (1e-5, -1e-5):
                changed = [part.copy() for part in model]
                changed[i][place] += step
                values.append(loss(quality.Model(*changed)))
            assert abs((values[0] - values[1]) / 2e-5 - slope[place]) < 1e-6


def test_one_poor_passage_is_found_in_new_texts():
    texts, labels = made_up_texts(3, 300)
    model = quality.fit(*encoded(texts), np.array(labels, float))
    texts, labels = made_up_texts(4, 90)
    features, counts = encoded(texts)
    score, _, weight, *_ = model.forward(features, counts)
    assert np.mean((score >= 0.5) == np.array(labels)) > 0.95
    assert (counts > 1).all() and abs(weight.sum() - len(texts)) < 1e-4


def test_passages_cover_whole_texts():
    texts = ["", None, "a", "word " * 79, "word " * 80, "word " * 100_000, "x" * 9000, " \n "]
    features, counts = encoded(texts)
    assert counts.tolist() == [1, 1, 1, 1, 2, quality.MOST_PASSAGES, 1, 1]
    assert features.shape == (counts.sum(), quality.FEATURES) and np.isfinite(features).all()
    # Only the last passage of this text has digits.
    features, counts = encoded(["word " * 500 + "12345"])
    digits = features[:, quality.CLASSES - 3]
    assert digits[-1] > 0 and not digits[:-1].any()


def test_tables_with_odd_rows(spark):
    texts, labels = made_up_texts(5, 200)
    rows = [(i, text, 7.0) for i, text in enumerate([*texts, None, "", " ", "!" * 5000])] + [(None, "no id", 7.0), (0, texts[0], 7.0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score double")
    known = spark.createDataFrame([*enumerate(labels), (None, 1), (3, None), (5, 0), (5, 1)], "doc_id long, quality int")
    found = quality.document_quality(documents, known).collect()
    assert len(found) == len(rows) and all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in found)
    unseen = [row for row in found if row.held_out and row.doc_id is not None and row.doc_id < 200]
    assert np.mean([row.predicted == labels[row.doc_id] for row in unseen]) > 0.8
    assert quality.document_quality(documents.limit(0), known).collect() == []
    assert len(quality.document_quality(documents, known.limit(0)).collect()) == len(rows)
