"""Line-first cleaning of texts.

Each line is judged by itself: one that fails a rule is removed, and a text
that loses too many of its words this way is rejected as a whole. A few counts
of the whole text are taken in the same pass, with two limits of their own.

Rules for a line:

* punctuation: it has ``MIN_PLAIN_WORDS`` words or more and no sentence mark at
  all, or more ``!`` and ``?`` than a third of its words, or a symbol for every
  third word;
* navigation: separators such as ``|`` or ``>`` standing alone make up a fifth of
  its words or more, three at least;
* boilerplate: it is short and holds a phrase of ``BOILERPLATE``, or it repeats an
  earlier line of the same text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidemark.llm.words import U64, Texts, find_words, mix, span_hashes, text_groups, window_hashes

MIN_WORDS = 50
#: Per cent of the words that repeated runs of three words may cover.
MAX_REPEATED = 50
#: Share of its words that a text may lose with its failed lines.
MAX_LOST = 0.4
MIN_PLAIN_WORDS = 30
SHORT_LINE_WORDS = 40

SYMBOLS = b"#*$%&|<>"
SEPARATORS = b"|>/\\-~*+=<"
SENTENCE_MARKS = ".!?:;,…。，！？،؟।"
BOILERPLATE = (
    "accept cookies", "all rights reserved", "click here", "cookie policy", "enable javascript",
    "follow us on", "log in to", "lorem ipsum", "powered by", "privacy policy", "read more",
    "share this", "sign up for", "skip to content", "subscribe to", "terms of service", "terms of use",
    "use of cookies", "uses cookies",
)

_wide_marks = re.compile("|".join(mark for mark in SENTENCE_MARKS if not mark.isascii()).encode())


def _is_one_of(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_symbol, _separator, _shout = _is_one_of(SYMBOLS), _is_one_of(SEPARATORS), _is_one_of(b"!?")
_mark = _is_one_of("".join(filter(str.isascii, SENTENCE_MARKS)).encode())


class Lines(NamedTuple):
    """Lines of a group of texts, with the verdict on each."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    words: np.ndarray
    repeats: np.ndarray
    failed: np.ndarray


def _seen_before(keys: np.ndarray) -> np.ndarray:
    """Whether the same key stands further ahead."""
    order = np.argsort(keys, kind="stable")
    seen = np.zeros(len(keys), bool)
    seen[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return seen


def _phrase_places(raw: bytes) -> np.ndarray:
    """Where a boilerplate phrase starts, in any case, in ascending order."""
    raw, places = raw.lower(), []
    for phrase in BOILERPLATE:
        at = raw.find(phrase.encode())
        while at >= 0:
            places.append(at)
            at = raw.find(phrase.encode(), at + 1)
    return np.array(sorted(places), np.int64)


def judge_lines(texts: Texts, words) -> Lines:
    """Split a group's texts at line feeds and apply the rules to each line."""
    data = texts.data
    feeds = np.flatnonzero(data == ord("\n"))
    # Every text and every line feed starts a line; an empty text has one empty line.
    start = np.concatenate([texts.starts[:-1], feeds + 1])
    text = np.concatenate([np.arange(len(texts)), np.searchsorted(texts.starts, feeds, "right") - 1])
    order = np.lexsort((start, text))
    start, text = start[order], text[order]
    end = texts.starts[text + 1].copy()
    follows = text[1:] == text[:-1]
    end[:-1][follows] = start[1:][follows] - 1

    def within(places: np.ndarray) -> np.ndarray:
        """How many of the (ascending) places are in each line."""
        return np.searchsorted(places, end) - np.searchsorted(places, start)

    count = within(words.start)
    alone = words.start[(words.end - words.start == 1) & _separator[data[np.minimum(words.start, max(0, len(data) - 1))]]]
    raw = data.tobytes()
    marks = within(np.flatnonzero(_mark[data])) + within(np.fromiter((m.start() for m in _wide_marks.finditer(raw)), np.int64))
    phrases = within(_phrase_places(raw))
    repeats = (count > 0) & _seen_before(mix(span_hashes(data, start, end, fold_case=False) ^ mix(text.astype(U64))))
    separators = within(alone)
    punctuation = (marks == 0) & (count >= MIN_PLAIN_WORDS)
    punctuation |= 3 * within(np.flatnonzero(_shout[data])) > np.maximum(count, 6)
    punctuation |= 3 * within(np.flatnonzero(_symbol[data])) > np.maximum(count, 6)
    navigation = (separators >= 3) & (5 * separators >= count)
    boilerplate = (phrases > 0) & (count <= SHORT_LINE_WORDS) | repeats
    return Lines(text, start, end, count, repeats, (count > 0) & (punctuation | navigation | boilerplate))


def repeated_words(words, width: int = 3) -> np.ndarray:
    """Whether each word is in a run of ``width`` words that its text has twice or more."""
    covered = np.zeros(len(words.hash), bool)
    windows = window_hashes(words.hash, width)
    if len(windows):
        inside = np.flatnonzero(words.text[: len(windows)] == words.text[width - 1 :])
        keys = mix(windows[inside] ^ mix(words.text[inside].astype(U64)))
        _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
        for place in range(width):
            covered[inside[counts[which] > 1] + place] = True
    return covered


def _judge_group(texts: Texts) -> tuple[dict[str, np.ndarray], list[str]]:
    """Counts and verdict of each text, and the texts without their failed lines."""
    words = find_words(texts, fold_case=False)
    lines = judge_lines(texts, words)
    size = len(texts)

    def total(text: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(text, weights=weights, minlength=size).astype(np.int64)

    characters = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    symbols = np.flatnonzero(_symbol[texts.data])
    counts = {
        "n_words": total(words.text),
        "word_chars": total(words.text, characters[words.end] - characters[words.start]),
        "n_symbols": total(np.searchsorted(texts.starts, symbols, "right") - 1),
        "n_dup_lines": total(lines.text[lines.repeats]),
        "n_repeat_words": total(words.text[repeated_words(words)]),
        "n_lost_words": total(lines.text, np.where(lines.failed, lines.words, 0)),
    }
    counts["base_failed"] = (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEATED * counts["n_words"]
    )
    counts["kept"] = ~counts["base_failed"] & (counts["n_lost_words"] <= MAX_LOST * counts["n_words"])

    raw = texts.data.tobytes()
    cleaned = [raw[a:b] for a, b in zip(texts.starts[:-1].tolist(), texts.starts[1:].tolist())]
    for text in np.unique(lines.text[lines.failed]).tolist():
        own = slice(*np.searchsorted(lines.text, (text, text + 1)))
        good = ~lines.failed[own]
        cleaned[text] = b"\n".join(raw[a:b] for a, b in zip(lines.start[own][good].tolist(), lines.end[own][good].tolist()))
    return counts, [text.decode() for text in cleaned]


VERDICT = T.StructType(
    [
        *(T.StructField(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_words")),
        T.StructField("base_failed", T.BooleanType()),
        T.StructField("kept", T.BooleanType()),
    ]
)


def clean_lines(documents: DataFrame, text: str = "text", keep: list[str] | None = None, cleaned: str | None = "clean_text") -> DataFrame:
    """Remove failing lines from each text and judge what is left.

    Returns the columns ``keep`` (all by default), the text without its failed
    lines under the name ``cleaned`` (left out if that is None), and:
    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    with a word that repeat an earlier one), n_repeat_words (words in runs of
    three that the text has more than once), n_lost_words (words in failed
    lines), base_failed (too few words or too many repeated ones) and kept (the
    verdict). Null and empty texts have zeros and fail. An input column with the
    name of a result is replaced.
    """
    made = [*([T.StructField(cleaned, T.StringType())] if cleaned else []), *VERDICT]
    keep = [name for name in (documents.columns if keep is None else keep) if name not in {f.name for f in made}]
    schema = T.StructType([*documents.select(keep).schema, *made])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_judge_group(group) for group in text_groups(batch.column(text))]
            columns = [batch.column(name) for name in keep]
            if cleaned:
                columns.append(pa.array([x for _, texts in parts for x in texts], pa.string()))
            for field in VERDICT:
                values = np.concatenate([counts[field.name] for counts, _ in parts] or [np.zeros(0, np.int64)])
                columns.append(pa.array(values, pa.bool_() if field.dataType == T.BooleanType() else pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return documents.mapInArrow(judge, schema)


def line_quality(documents: DataFrame) -> DataFrame:
    """Counts and verdict for each document, without its text."""
    return clean_lines(documents.select("doc_id", "text"), keep=["doc_id"], cleaned=None)
