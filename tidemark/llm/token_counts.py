"""Token counts of whole texts under a byte-level BPE tokenizer.

A text up to ``chunk_chars`` long is counted piece by piece: it is cut before
every white space that follows other characters, and each distinct piece of a
batch is encoded once. A longer text is encoded in overlapping chunks, and two
neighbouring chunks are spliced at a cut inside their overlap that both of them
have as a token boundary. If the overlap holds none, it is widened and the
second chunk encoded again, in the worst case with all of the text so far.

Both rest on one property of byte-level BPE: its split pattern has no
alternative that runs from a character into a white space behind it, and looks
ahead but never back. A token therefore always starts at such a cut, and what
follows a cut is encoded alike whatever stands before it. Tokenizers with a
normalizer, an added prefix space or special tokens that hold white space lack
this property and are refused.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.words import Texts, find_words, span_hashes, text_groups

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 500
#: Distinct pieces whose counts a worker remembers; beyond it, it starts afresh.
REMEMBERED_PIECES = 2_000_000
#: Pieces given to one call of the tokenizer.
PIECES_AT_ONCE = 2_000

_cut = re.compile(r"(?<=\S)(?=[ \t\r\n])")


def load_tokenizer(definition: str):
    """A tokenizer from its JSON text, checked for the property above."""
    from tokenizers import Tokenizer

    parts = json.loads(definition)
    split = parts.get("pre_tokenizer") or {}
    if (
        parts.get("normalizer")
        or split.get("type") != "ByteLevel"
        or split.get("add_prefix_space")
        or not split.get("use_regex", True)
        or any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] for t in parts["added_tokens"])
    ):
        raise ValueError("token counts need a byte-level BPE tokenizer without normalizer or prefix space")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _token_starts(tokenizer, text: str, begin: int, end: int) -> np.ndarray:
    """Where the tokens of text[begin:end] start, as places in the text."""
    offsets = tokenizer.encode(text[begin:end], add_special_tokens=False).offsets
    return np.fromiter((start for start, _ in offsets), np.int64, len(offsets)) + begin


def count_long_text(tokenizer, text: str, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> int:
    """Tokens of a text that is encoded in overlapping chunks.

    ``begin`` is always the start of the text or a cut, so a chunk's tokens are
    right up to its last cut; only what is behind that can depend on text the
    chunk doesn't hold.
    """
    total, begin, end = 0, 0, min(len(text), chunk_chars)
    starts = _token_starts(tokenizer, text, begin, end)
    while end < len(text):
        overlap = overlap_chars
        while True:
            low = max(begin, end - overlap)
            next_end = min(len(text), end + chunk_chars)
            following = _token_starts(tokenizer, text, low, next_end)
            shared = np.intersect1d(starts, following)
            splice = max((m.start() for m in _cut.finditer(text, low + 1, end) if _holds(shared, m.start())), default=None)
            if splice is not None:
                total += int(np.searchsorted(starts, splice))
                starts = following[np.searchsorted(following, splice) :]
                begin = splice
                break
            if low == begin:  # no cut anywhere in the chunk: its text has to be encoded with what follows
                starts = following
                break
            overlap *= 4
        end = next_end
    return total + len(starts)


def _holds(places: np.ndarray, place: int) -> bool:
    at = int(np.searchsorted(places, place))
    return at < len(places) and places[at] == place


def _pieces(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of the pieces that a group's texts are cut into."""
    words = find_words(texts, fold_case=False)
    data, end = texts.data, words.end
    last, second, third = (data[np.maximum(end - back, 0)] for back in (1, 2, 3))
    # White space outside ASCII is no place to cut behind. Its UTF-8 forms are
    # C2 85, C2 A0, E1 9A 80, E2 80 .., E2 81 9F and E3 80 80; a few other
    # characters look alike here, which only makes a piece longer.
    blank = (second == 0xC2) & np.isin(last, (0x85, 0xA0)) | np.isin(third, (0xE1, 0xE2, 0xE3)) & np.isin(second, (0x80, 0x81, 0x9A))
    cuts = np.unique(np.concatenate([end[~blank], texts.starts]))
    start, stop = cuts[:-1], cuts[1:]
    return start, stop, np.searchsorted(texts.starts, start, "right") - 1


def _count_group(tokenizer, texts: Texts, known: dict[int, int]) -> np.ndarray:
    """Tokens of each text of a group; ``known`` has the counts of pieces by hash."""
    start, stop, text = _pieces(texts)
    if not len(start):
        return np.zeros(len(texts), np.int64)
    distinct, first, which = np.unique(
        span_hashes(texts.data, start, stop, fold_case=False), return_index=True, return_inverse=True
    )
    keys = distinct.tolist()
    new = [i for i, key in enumerate(keys) if key not in known]
    raw = texts.data.tobytes()
    for at in range(0, len(new), PIECES_AT_ONCE):
        part = new[at : at + PIECES_AT_ONCE]
        pieces = [raw[start[first[i]] : stop[first[i]]].decode() for i in part]
        encoded = tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        counts = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(part))
        known.update(zip((keys[i] for i in part), counts.tolist()))
    tokens = np.fromiter((known[key] for key in keys), np.int64, len(keys))
    return np.bincount(text, weights=tokens[which], minlength=len(texts)).astype(np.int64)


def count_tokens(
    documents: DataFrame,
    tokenizer_json: str,
    text: str = "text",
    n_tokens: str = "n_tokens",
    keep: list[str] | None = None,
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Add a column with the number of tokens of each text.

    ``tokenizer_json`` is the tokenizer's definition (the content of its JSON
    file, a few MB), which is sent to the executors. ``keep`` names the columns
    to return with the counts, by default all of them. No begin, end or padding
    tokens are counted, and nothing is truncated. A special token's string
    inside a text counts as that token. Null and empty texts have 0 tokens. A
    column that already has the name ``n_tokens`` is replaced.
    """
    load_tokenizer(tokenizer_json)
    keep = [name for name in (documents.columns if keep is None else keep) if name != n_tokens]
    definition = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema = T.StructType([*documents.select(keep).schema, T.StructField(n_tokens, T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = load_tokenizer(definition.value), {}
        for batch in batches:
            column = batch.column(text)
            totals = np.zeros(len(column), np.int64)
            is_long = pc.greater(pc.utf8_length(column), chunk_chars).fill_null(False)
            for group in text_groups(pc.if_else(is_long, pa.scalar(None, column.type), column)):
                if len(known) > REMEMBERED_PIECES:
                    known.clear()
                totals[group.first : group.first + len(group)] = _count_group(tokenizer, group, known)
            for row in np.flatnonzero(is_long.to_numpy(zero_copy_only=False)).tolist():
                totals[row] = count_long_text(tokenizer, column[row].as_py(), chunk_chars)
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in keep), pa.array(totals)], names=[*keep, n_tokens])

    return documents.mapInArrow(count, schema)


def token_counts(documents: DataFrame, tokenizer_json: str, limit: int = 512) -> DataFrame:
    """Size report for a context length: doc_id, n_bytes (UTF-8), n_tokens and
    whether the text is over ``limit`` tokens."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counted = count_tokens(documents.select("doc_id", "text", n_bytes), tokenizer_json, keep=["doc_id", "n_bytes"])
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
