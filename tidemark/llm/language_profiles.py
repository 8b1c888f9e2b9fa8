"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A run of three letters has the
product of its letters' vectors, each shifted by its place, so different runs are
nearly orthogonal. The sum over all runs of a text is its profile, and the sum over
all texts of a language is that language's prototype. A text belongs to the
language whose prototype has the largest cosine with its profile.

Letters are read in lower case; whatever stands between them is one gap, which
counts like a letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.words import Texts, text_groups

DIMENSIONS = 1024
UNKNOWN = "und"
#: Distinct runs whose vectors are held at once.
RUNS_AT_ONCE = 4096
SEED = 7


@lru_cache(1)
def _letters() -> np.ndarray:
    """For every code point, that of its lower case if it is a letter, else 0."""
    table = np.zeros(0x110000, np.int64)
    for code in range(0x33480):  # no letters are assigned behind it
        if (character := chr(code)).isalpha():
            table[code] = ord(character.lower()[0])
    return table


@lru_cache(50_000)
def _letter_vector(code: int, dimensions: int) -> np.ndarray:
    return np.random.default_rng((SEED, code)).integers(0, 2, dimensions, dtype=np.int8) * np.int8(2) - np.int8(1)


def _runs(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """All runs of three letters or gaps, as three code points in one number, and their texts.

    A gap stands before and after each text.
    """
    codes = _letters()[np.frombuffer(texts.data.tobytes().decode().encode("utf-32-le"), np.uint32)]
    begins = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])[texts.starts]
    text = np.repeat(np.arange(len(texts)), np.diff(begins))
    text = np.concatenate([text, np.arange(len(texts)), np.arange(len(texts))])
    place = np.concatenate([np.arange(len(codes)), begins[:-1] - 0.5, begins[1:] - 0.5])
    order = np.lexsort((place, text)) if len(texts) else np.zeros(0, np.int64)
    codes, text = np.concatenate([codes, np.zeros(2 * len(texts), np.int64)])[order], text[order]
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 0) | (codes[:-1] != 0) | (text[1:] != text[:-1])
    codes, text = codes[keep], text[keep]
    inside = text[2:] == text[:-2]
    return ((codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:])[inside], text[2:][inside]


def profiles(runs: np.ndarray, owner: np.ndarray, owners: int, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Sum of the runs' vectors for each owner; all sums are whole numbers."""
    total = np.zeros((owners, dimensions), np.float32)
    order = np.argsort(runs)
    runs, owner = runs[order], owner[order]
    new = np.ones(len(runs), bool)
    new[1:] = runs[1:] != runs[:-1]
    distinct, number = runs[new], np.cumsum(new) - 1
    for first in range(0, len(distinct), RUNS_AT_ONCE):
        some = distinct[first : first + RUNS_AT_ONCE]
        vectors = np.ones((len(some), dimensions), np.int8)
        for place in range(3):
            codes, which = np.unique((some >> (42 - 21 * place)) & 0x1FFFFF, return_inverse=True)
            vectors *= np.stack([np.roll(_letter_vector(int(code), dimensions), 2 - place) for code in codes])[which]
        own = slice(*np.searchsorted(number, (first, first + len(some))))
        counts = np.bincount(owner[own] * len(some) + number[own] - first, minlength=owners * len(some))
        total += counts.reshape(owners, len(some)).astype(np.float32) @ vectors.astype(np.float32)
    return total


def learn_prototypes(documents: DataFrame, text: str = "text", lang: str = "lang", dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """Prototype of each language, from all rows whose language is known.

    Tasks sum up what they read, so the driver gets one vector for each language.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names, which = np.unique(np.array(batch.column("lang").to_pylist(), object).astype(str), return_inverse=True)
            for group in text_groups(batch.column("text")):
                runs, owner = _runs(group)
                added = profiles(runs, which[group.first + owner], len(names), dimensions)
                for name, vector in zip(names.tolist(), added.astype(np.int64)):
                    sums[name] = sums.get(name, 0) + vector
        for name, vector in sums.items():
            columns = [pa.array([name] * dimensions, pa.string()), pa.array(np.arange(dimensions)), pa.array(vector)]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "place", "value"])

    known = documents.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    sums = known.mapInArrow(bundle, "lang string, place long, value long").groupBy("lang", "place").agg(F.sum("value"))
    found: dict[str, np.ndarray] = {}
    for name, place, value in sums.collect():
        found.setdefault(name, np.zeros(dimensions))[place] = value
    return {name: found[name] for name in sorted(found) if found[name].any()}


def predict_language(
    documents: DataFrame,
    prototypes: dict[str, np.ndarray],
    text: str = "text",
    keep: list[str] | None = None,
    lang_pred: str = "lang_pred",
    score: str = "score",
) -> DataFrame:
    """Add the nearest prototype's language and the cosine with it, 0 at least.

    What all languages share is taken out of profiles and prototypes first. A
    text that is null or has no letter gets ``und`` and 0; of equal cosines, the
    first language by name wins. ``keep`` names the input columns to return, by
    default all; one with the name of a result is replaced.
    """
    keep = [name for name in (documents.columns if keep is None else keep) if name not in (lang_pred, score)]
    schema = T.StructType(
        [*documents.select(keep).schema, T.StructField(lang_pred, T.StringType()), T.StructField(score, T.DoubleType())]
    )
    names = np.array([*prototypes, UNKNOWN], object)
    unit = np.array([vector / np.linalg.norm(vector) for vector in prototypes.values()])
    shared = unit.mean(axis=0) if len(unit) > 1 else 0.0

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = unit - shared
        own = own / np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-12) if len(unit) else own
        for batch in batches:
            best, cosine = np.full(batch.num_rows, len(unit)), np.zeros(batch.num_rows)
            for group in text_groups(batch.column(text)):
                runs, owner = _runs(group)
                with_letter = np.bincount(owner[runs != 0], minlength=len(group)) > 0
                profile = profiles(runs, owner, len(group), unit.shape[1] if len(unit) else 1)
                profile /= np.maximum(np.linalg.norm(profile, axis=1, keepdims=True), 1e-12)
                profile -= shared
                profile /= np.maximum(np.linalg.norm(profile, axis=1, keepdims=True), 1e-12)
                if len(unit):
                    near = profile @ own.T
                    rows = group.first + np.flatnonzero(with_letter)
                    best[rows] = near.argmax(axis=1)[with_letter]
                    cosine[rows] = near.max(axis=1)[with_letter].clip(0, 1)
            columns = [*(batch.column(name) for name in keep), pa.array(names[best].tolist(), pa.string()), pa.array(cosine)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return documents.mapInArrow(nearest, schema)


def document_languages(documents: DataFrame) -> DataFrame:
    """Predicted language of each document, from prototypes of four fifths of them.

    A document is held out of the learning if the CRC-32 of its id's text is a
    multiple of 5.
    """
    number = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    split = documents.select("doc_id", (number % 5 == 0).alias("held_out"), "lang", "text")
    prototypes = learn_prototypes(split.where("not held_out"))
    return predict_language(split.drop("lang"), prototypes, keep=["doc_id", "held_out"])
