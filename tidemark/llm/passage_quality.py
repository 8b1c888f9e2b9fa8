"""Quality scores of texts by attention over their passages.

Only whole texts are labelled, but a text can be poor for the sake of some of its
passages. Each passage is therefore encoded on its own, a gated attention learns
from the texts' labels which passages matter, and the average that it weighs is
scored (multiple-instance learning).

A text is cut into passages of equal length, as many as its words fill, up to
``MOST_PASSAGES``; longer texts have longer passages. So whole texts are read, and
what a text adds to the training data is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.words import U64, Texts, find_words, mix, text_groups

#: Labelled texts that the model is fitted on, at most; they are drawn by a hash of the id.
TRAINING_ROWS = 10_000
PASSAGE_WORDS = 40
MOST_PASSAGES = 32
#: Buckets that a passage's words are hashed to.
WORD_BUCKETS = 32
HIDDEN = 16
EPOCHS = 30
THRESHOLD = 0.3

# Each ASCII punctuation mark is a class of characters of its own; behind them come
# small and capital letters, digits, blanks, and characters outside ASCII.
_marks = [code for code in range(33, 127) if not chr(code).isalnum()]
_class = np.full(256, len(_marks) + 4, np.int64)
_class[:33] = len(_marks) + 3
_class[_marks] = np.arange(len(_marks))
for _first, _last, _number in (("a", "z", 0), ("A", "Z", 1), ("0", "9", 2)):
    _class[ord(_first) : ord(_last) + 1] = len(_marks) + _number
CLASSES = len(_marks) + 5
FEATURES = CLASSES + 3 + WORD_BUCKETS


def _new(*columns: np.ndarray) -> np.ndarray:
    """Where a row of sorted columns differs from the one before it."""
    return np.append(True, np.logical_or.reduce([one[1:] != one[:-1] for one in columns]))[: len(columns[0])]


def encode_passages(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages in order, and the number of passages of each text.

    A passage is described by its shares of character classes, by how many of its
    words and pairs of words repeat earlier ones, by the length of its words and by
    hashed words. A text without words has one passage, of its characters only.
    """
    words = find_words(texts)
    n_words = np.bincount(words.text, minlength=len(texts))
    counts = np.clip(n_words // PASSAGE_WORDS, 1, MOST_PASSAGES)
    first = np.cumsum(counts) - counts
    place = np.arange(len(words.text)) - (np.cumsum(n_words) - n_words)[words.text]
    passage = first[words.text] + place * counts[words.text] // np.maximum(n_words[words.text], 1)
    total = int(counts.sum())

    # A passage reaches from its first word to that of the next one, or to an end of the text.
    begin = np.zeros(total, np.int64)
    new = _new(passage)
    begin[passage[new]] = words.start[new]
    begin[first] = texts.starts[:-1]
    sizes = np.diff(np.append(begin, texts.starts[-1]))
    of_byte = np.repeat(np.arange(total), sizes)
    shares = np.bincount(of_byte * CLASSES + _class[texts.data], minlength=total * CLASSES).reshape(total, CLASSES)

    n = np.bincount(passage, minlength=total)
    found = [np.sqrt(shares / np.maximum(sizes, 1)[:, None])]
    pairs = mix(words.hash[:-1] * U64(3) + words.hash[1:])[passage[1:] == passage[:-1]]
    for hashes, owner in ((words.hash, passage), (pairs, passage[1:][passage[1:] == passage[:-1]])):
        order = np.lexsort((hashes, owner))
        once = np.bincount(owner[order][_new(hashes[order], owner[order])], minlength=total)
        found.append((1 - once / np.maximum(np.bincount(owner, minlength=total), 1))[:, None])
    letters = np.bincount(passage, weights=words.end - words.start, minlength=total)
    found.append(np.minimum(letters / np.maximum(n, 1) / 20, 3)[:, None])
    bucket = (words.hash >> U64(40)).astype(np.int64) % WORD_BUCKETS
    hashed = np.bincount(passage * WORD_BUCKETS + bucket, minlength=total * WORD_BUCKETS).reshape(total, WORD_BUCKETS)
    found.append(np.sqrt(hashed / np.maximum(n, 1)[:, None]))
    return np.concatenate(found, axis=1).astype(np.float32), counts


def _probability(value: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


class Model(NamedTuple):
    """Weights of the encoder, of both halves of the attention, and of the score."""

    encoder: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    score: np.ndarray

    def forward(self, features: np.ndarray, counts: np.ndarray) -> tuple:
        """Probability of each text, with what the slopes need."""
        first = np.cumsum(counts) - counts
        inputs = np.concatenate([features, np.ones((len(features), 1), features.dtype)], axis=1)
        encoded = np.tanh(inputs @ self.encoder)
        signal, gate = np.tanh(encoded @ self.signal), _probability(encoded @ self.gate)
        strength = (signal * gate) @ self.attention
        strength = np.exp(strength - np.repeat(np.maximum.reduceat(strength, first), counts))
        weight = strength / np.repeat(np.add.reduceat(strength, first), counts)
        text = np.add.reduceat(encoded * weight[:, None], first, axis=0)
        return _probability(text @ self.score[:-1] + self.score[-1]), text, weight, encoded, signal, gate, inputs

    def slopes(self, features: np.ndarray, counts: np.ndarray, label: np.ndarray) -> "Model":
        """Slopes of the mean logistic loss."""
        found, text, weight, encoded, signal, gate, inputs = self.forward(features, counts)
        error = (found - label) / len(label)
        of_text = np.repeat(error[:, None] * self.score[:-1], counts, axis=0)
        # A passage's weight counts by how far the passage is from its text's average.
        of_strength = weight * (of_text * (encoded - np.repeat(text, counts, axis=0))).sum(axis=1)
        of_signal = of_strength[:, None] * self.attention * gate * (1 - signal**2)
        of_gate = of_strength[:, None] * self.attention * signal * gate * (1 - gate)
        of_encoded = of_text * weight[:, None] + of_signal @ self.signal.T + of_gate @ self.gate.T
        return Model(
            inputs.T @ (of_encoded * (1 - encoded**2)),
            encoded.T @ of_signal,
            encoded.T @ of_gate,
            (signal * gate).T @ of_strength,
            np.append(text.T @ error, error.sum()),
        )


def fit(features: np.ndarray, counts: np.ndarray, label: np.ndarray, epochs: int = EPOCHS) -> Model:
    """Fit the model to passages (``counts`` of them for each text) and labels, by Adam
    over batches of 64 texts. Without texts of both labels, the score is constant."""
    draw = np.random.default_rng(7)
    share = (label.sum() + 0.5) / (len(label) + 1)
    shapes = (FEATURES + 1, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN,), (HIDDEN + 1,)
    weights = [draw.normal(0, 1 / np.sqrt(shape[0]), shape) for shape in shapes]
    weights[-1] = np.append(np.zeros(HIDDEN), np.log(share / (1 - share)))
    if not 0 < label.sum() < len(label):
        return Model(*weights)
    first = np.cumsum(counts) - counts
    means, squares, step = [0.0] * len(weights), [0.0] * len(weights), 0
    for _ in range(epochs):
        order = draw.permutation(len(label))
        for rows in np.array_split(order, -(-len(order) // 64)):
            passages = np.repeat(first[rows] - np.cumsum(counts[rows]) + counts[rows], counts[rows]) + np.arange(counts[rows].sum())
            slopes = Model(*weights).slopes(features[passages], counts[rows], label[rows])
            step += 1
            for i, slope in enumerate(slopes):
                slope = slope + 1e-5 * weights[i]
                means[i] = 0.9 * means[i] + 0.1 * slope
                squares[i] = 0.999 * squares[i] + 0.001 * slope**2
                weights[i] = weights[i] - 0.01 * (means[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.999**step)) + 1e-8)
    return Model(*weights)


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fit a model to the passages of at most ``rows`` labelled documents.

    ``labels`` has doc_id and quality (0 or 1; rows without either are left out, and of
    several labels of a document the higher holds). The driver receives at most
    ``MOST_PASSAGES`` vectors for each of these documents.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch.column("text")):
                features, counts = encode_passages(group)
                offsets = pa.array(np.append(0, np.cumsum(counts)) * FEATURES, pa.int32())
                found = pa.ListArray.from_arrays(offsets, pa.array(features.reshape(-1)))
                others = (batch.column(name).slice(group.first, len(group)) for name in ("place", "label"))
                yield pa.RecordBatch.from_arrays([*others, found], names=["place", "label", "passages"])

    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    texts = texts.select(F.xxhash64("doc_id", "text").alias("place"), F.col("label").cast("int"), "text")
    # Sorted, so that the order in which tasks end doesn't change the model.
    found = texts.mapInArrow(encode, "place long, label int, passages array<float>").toArrow().sort_by("place")
    if not len(found):
        return fit(np.zeros((0, FEATURES), np.float32), np.zeros(0, np.int64), np.zeros(0))
    lists = found.column("passages").combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    counts = np.diff(lists.offsets.to_numpy()) // FEATURES
    return fit(lists.flatten().to_numpy().reshape(-1, FEATURES), counts, found.column("label").to_numpy().astype(float))


def score_texts(documents: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None, score: str = "score") -> DataFrame:
    """Add the model's score of each whole text, 0 to 1. Null is scored as an empty text.

    ``keep`` names the input columns to return, by default all; one with the name of the
    result is replaced.
    """
    keep = [name for name in (documents.columns if keep is None else keep) if name != score]
    schema = T.StructType([*documents.select(keep).schema, T.StructField(score, T.DoubleType())])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.forward(*encode_passages(group))[0] for group in text_groups(batch.column(text))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in keep), pa.array(np.concatenate([np.zeros(0), *scores]))], names=schema.names
            )

    return documents.mapInArrow(rate, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label may not be learned: a fifth of all, by the CRC-32 of its id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def document_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents with a model that has not seen the labels of those held out."""
    model = train(documents, labels.where(~held_out()))
    rated = score_texts(documents.select("doc_id", "text", held_out().alias("held_out")), model, keep=["doc_id", "held_out"])
    return rated.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
