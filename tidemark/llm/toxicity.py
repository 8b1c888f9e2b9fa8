"""Toxicity scores from a factorization machine over hashed terms.

A text's features are the hashes of its distinct words. Besides a weight for each
term, the model has a short vector for each; the products of these vectors weigh
pairs of terms. It can so learn that two terms are harmful together though neither
is alone, which a sum of weights cannot express.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.words import NOT_ALPHANUMERIC, U64, Texts, find_words, text_groups

#: Labelled rows that the model is fitted on, at most; they are drawn by a hash of the id.
TRAINING_ROWS = 20_000
HASH_BITS = 20
#: Terms that the model keeps: those whose presence tells most about the label.
TERMS = 1024
FACTORS = 4
EPOCHS = 40
THRESHOLD = 0.7


class Model(NamedTuple):
    """Terms in ascending order, their weights and vectors, and the constant."""

    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    constant: float

    def score(self, text: np.ndarray, term: np.ndarray, texts: int) -> np.ndarray:
        """Probability of the label for each text, from its distinct terms."""
        place = np.searchsorted(self.terms, term)
        known = np.append(self.terms, -1)[place] == term
        text, place = text[known], place[known]
        total = self.constant + np.bincount(text, weights=self.weights[place], minlength=texts)
        for factor in self.vectors.T:
            sums = np.bincount(text, weights=factor[place], minlength=texts)
            total += 0.5 * (sums**2 - np.bincount(text, weights=factor[place] ** 2, minlength=texts))
        return _probability(total)


def _probability(value: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def distinct_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(text, term) for each distinct hashed word, sorted by both."""
    words = find_words(texts, separators=NOT_ALPHANUMERIC)
    pairs = np.unique((words.text << HASH_BITS) | (words.hash >> U64(64 - HASH_BITS)).astype(np.int64))
    return pairs >> HASH_BITS, pairs & ((1 << HASH_BITS) - 1)


def _telling_terms(text: np.ndarray, term: np.ndarray, label: np.ndarray, most: int) -> np.ndarray:
    """Terms with the largest chi-square statistic of presence against the label.

    Those that chance explains (below 10.8, one in a thousand) are left out.
    """
    present = np.bincount(term, minlength=1 << HASH_BITS).astype(float)
    positive = np.bincount(term, weights=label[text], minlength=1 << HASH_BITS)
    rows, share = len(label), label.mean()
    spread = present * (1 - present / rows) * share * (1 - share)
    statistic = np.divide((positive - present * share) ** 2, spread, out=np.zeros_like(spread), where=spread > 0)
    best = np.argsort(-statistic, kind="stable")[:most]
    return np.sort(best[statistic[best] > 10.8])


def fit(text: np.ndarray, term: np.ndarray, label: np.ndarray, terms: int = TERMS, factors: int = FACTORS, epochs: int = EPOCHS) -> Model:
    """Fit the machine to distinct (text, term) pairs and the label of each text.

    Minimizes the logistic loss, with a small penalty on all weights, by Adam
    over batches of 256 texts. Without texts of both labels, the score is constant.
    """
    share = (label.sum() + 0.5) / (len(label) + 1)
    chosen = _telling_terms(text, term, label, terms) if 0 < label.sum() < len(label) else np.zeros(0, np.int64)
    draw = np.random.default_rng(11)
    state = np.concatenate([np.zeros((len(chosen), 1)), draw.normal(0, 0.1, (len(chosen), factors))], axis=1)
    constant = float(np.log(share / (1 - share)))
    if not len(chosen):
        return Model(chosen, state[:, 0], state[:, 1:], constant)
    place = np.searchsorted(chosen, term)
    known = np.append(chosen, -1)[place] == term
    present = np.zeros((len(label), len(chosen)), np.bool_)
    present[text[known], place[known]] = True

    first, second, step = np.zeros((len(chosen) + 1, factors + 1)), np.zeros((len(chosen) + 1, factors + 1)), 0
    for _ in range(epochs):
        order = draw.permutation(len(label))
        for rows in np.array_split(order, -(-len(order) // 256)):
            has = present[rows].astype(float)
            weights, vectors = state[:, 0], state[:, 1:]
            sums = has @ vectors
            value = constant + has @ weights + 0.5 * (sums**2 - has @ vectors**2).sum(axis=1)
            error = (_probability(value) - label[rows]) / len(rows)
            slope = np.zeros_like(first)
            slope[:-1, 0] = has.T @ error
            slope[:-1, 1:] = has.T @ (error[:, None] * sums) - vectors * (has.T @ error)[:, None]
            slope[:-1] += 1e-5 * state
            slope[-1, 0] = error.sum()
            step += 1
            first = 0.9 * first + 0.1 * slope
            second = 0.999 * second + 0.001 * slope**2
            move = 0.03 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
            state = state - move[:-1]
            constant -= float(move[-1, 0])
    return Model(chosen, state[:, 0], state[:, 1:], constant)


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fit a model to the texts of at most ``rows`` labelled documents.

    ``labels`` has doc_id and toxic (0 or 1; rows without either are left out, and
    of several labels of a document the higher holds). The sample is small enough
    to broadcast whatever the size of the tables, so no text is shuffled.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch.column("text")):
                text, term = distinct_terms(group)
                offsets = np.searchsorted(text, np.arange(len(group) + 1))
                found = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(term, pa.int32()))
                toxic = batch.column("toxic").slice(group.first, len(group))
                yield pa.RecordBatch.from_arrays([toxic, found], names=["toxic", "terms"])

    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(F.col("toxic").cast("int"), "text")
    found = texts.mapInArrow(terms, "toxic int, terms array<int>").toArrow()
    lists = found.column("terms").combine_chunks()
    lists = lists if isinstance(lists, pa.ListArray) else pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *lists.chunks])
    text = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    return fit(text, lists.flatten().to_numpy().astype(np.int64), found.column("toxic").to_numpy().astype(float))


def score_texts(documents: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None, score: str = "score") -> DataFrame:
    """Add the model's score of each text, 0 to 1. Null is scored as an empty text.

    ``keep`` names the input columns to return, by default all; one with the name
    of the result is replaced.
    """
    keep = [name for name in (documents.columns if keep is None else keep) if name != score]
    schema = T.StructType([*documents.select(keep).schema, T.StructField(score, T.DoubleType())])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(*distinct_terms(group), len(group)) for group in text_groups(batch.column(text))]
            columns = [*(batch.column(name) for name in keep), pa.array(np.concatenate([np.zeros(0), *scores]))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return documents.mapInArrow(rate, schema)


def without_toxic(documents: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """Documents whose score stays below the threshold, with their own columns."""
    model = train(documents, labels)
    others = F.struct(*(name for name in documents.columns if name != text)).alias("others")
    rated = score_texts(documents.select(others, text), model, text).where(F.col("score") < THRESHOLD)
    return rated.select(*(text if name == text else F.col("others")[name].alias(name) for name in documents.columns))


def learning_rows(doc_id: str = "doc_id"):
    """Whether a document may be learned from: two thirds of all, by the CRC-32 of its id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 3 != 1


def document_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents with a model that has not seen the labels of those held out."""
    model = train(documents, labels.where(learning_rows()))
    rated = score_texts(documents.select("doc_id", "text", (~learning_rows()).alias("held_out")), model, keep=["doc_id", "held_out"])
    return rated.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
