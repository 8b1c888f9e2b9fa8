"""Aligns the tokens that two tokenizers make of the same texts.

One tokenizer is a byte-level BPE that reads a space before the text, the other a
SentencePiece model that adds this space itself. Both start a new token at every
space behind a visible character. Texts are cut there into pieces, and each
distinct piece of a batch is encoded and aligned once.

Within a piece, ``merge_asof`` finds for the start of each token the token of the
other side that covers it. Of two tokens that overlap, one starts inside the other or
both start together, so the matches in both directions are all overlaps. Where
tokens of both sides end together, a group of tokens ends.

How often two token ids overlap in the whole corpus is counted in blocks: a block
holds the documents of one batch and the distinct id pairs in them. Only these pairs
meet their totals in a shuffle and go back to their block, so what moves grows with
the blocks' vocabularies and not with their links, and no table has to be broadcast.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.words import BLANKS, Texts, span_hashes, text_groups

#: Pieces that a worker remembers, and tokens in them; beyond either, it starts afresh.
REMEMBERED_PIECES = 400_000
REMEMBERED_TOKENS = 4_000_000
#: Bytes of new pieces that are encoded together.
ENCODED_BYTES = 500_000

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible characters of Latin-1 stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [value for value in range(256) if value not in visible]
    return {chr(value): value for value in visible} | {chr(256 + i): value for i, value in enumerate(others)}


class Tokenizers:
    """Both tokenizers with the bytes of each of their tokens."""

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor

        from tidemark.llm.token_counts import load_tokenizer

        self.first = load_tokenizer(definition)
        self.first.encode_special_tokens = True  # their strings in a text are plain text
        self.second = SentencePieceProcessor(model_proto=model)
        values = byte_values()
        self.first_bytes = [b""] * self.first.get_vocab_size()
        for token, place in self.first.get_vocab(with_added_tokens=False).items():
            self.first_bytes[place] = bytes(values.get(character, 63) for character in token)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces) or self.second.encode("a  b")[1:2] == self.second.encode("b"):
            raise ValueError("token alignment needs a SentencePiece model that keeps all spaces and starts a token at each word")
        self.second_bytes = [
            bytes([int(piece[3:-1], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.lengths = [np.array([len(one) for one in table], np.int64) for table in (self.first_bytes, self.second_bytes)]
        # A token's text in a list of groups, by what follows it: more of its side, or the other side.
        self.written = [
            np.array([[f"{i}," for i in range(len(table))], [f"{i}{end}" for i in range(len(table))]], object)
            for table, end in ((self.first_bytes, "|"), (self.second_bytes, ";"))
        ]

    def encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """Ids of both sides for a text that starts with a space; None unless both
        sides' tokens spell it."""
        first = self.first.encode(text, add_special_tokens=False).ids
        # The model adds no space to an empty text, but a single space at the end of a text is a token.
        second = self.second.encode(text[1:]) or [self.second.piece_to_id("▁")]
        spelled = text.encode()
        if b"".join(map(self.first_bytes.__getitem__, first)) != spelled or b"".join(map(self.second_bytes.__getitem__, second)) != spelled:
            return None
        return first, second


def overlaps(first: np.ndarray, second: np.ndarray, first_doc: np.ndarray, second_doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All overlapping tokens of two sides as (number in the first, number in the second).

    ``first`` and ``second`` hold the tokens' starts in ascending order; the others say
    which document or piece a token belongs to.
    """
    a = pd.DataFrame({"at": first, "doc": first_doc, "a": np.arange(len(first))})
    b = pd.DataFrame({"at": second, "doc": second_doc, "b": np.arange(len(second))})
    covering = pd.concat([pd.merge_asof(a, b, on="at", by="doc")[["a", "b"]], pd.merge_asof(b, a, on="at", by="doc")[["a", "b"]]])
    pairs = np.unique(covering["a"].to_numpy(np.int64) * max(1, len(second)) + covering["b"].to_numpy(np.int64))
    return pairs // max(1, len(second)), pairs % max(1, len(second))


class Pieces:
    """Aligned pieces by number: counts, links as id pairs, and groups as text."""

    def __init__(self, tokenizers: Tokenizers):
        self.tokenizers = tokenizers
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[int, int] = {}
        self.groups: list[str] = []
        self.spelled = np.zeros(0, bool)
        self.counts = np.zeros((0, len(COUNTS)), np.int64)
        self.links = np.zeros(0, np.int64)

    def add(self, pieces: list[str]) -> None:
        """Align pieces, each starting with a space, and number them on."""
        # White space at the end of a text would join the next piece's space.
        ends = [i + 1 for i, piece in enumerate(pieces) if piece[-1].isspace() or i + 1 == len(pieces)]
        encoded = [self.tokenizers.encode("".join(pieces[low:high])) for low, high in zip([0, *ends], ends)]
        if None not in encoded:
            self._align(pieces, *(np.concatenate(side).astype(np.int64) for side in zip(*encoded)))
        elif len(pieces) == 1:
            self._append([""], np.zeros((1, len(COUNTS)), np.int64), np.zeros(0, np.int64), spelled=False)
        else:  # find the pieces that a tokenizer doesn't spell
            self.add(pieces[: len(pieces) // 2])
            self.add(pieces[len(pieces) // 2 :])

    def _append(self, groups: list[str], counts: np.ndarray, links: np.ndarray, spelled: bool = True) -> None:
        self.groups += groups
        self.spelled = np.append(self.spelled, np.full(len(groups), spelled))
        self.counts = np.concatenate([self.counts, counts])
        self.links = np.append(self.links, links)

    def _align(self, pieces: list[str], first: np.ndarray, second: np.ndarray) -> None:
        bounds = np.cumsum([0, *(len(piece.encode()) for piece in pieces)])
        ends = [np.cumsum(lengths[ids]) for lengths, ids in zip(self.tokenizers.lengths, (first, second))]
        starts = [end - lengths[ids] for end, lengths, ids in zip(ends, self.tokenizers.lengths, (first, second))]
        owners = [np.searchsorted(bounds, start, "right") - 1 for start in starts]
        a, b = overlaps(*starts, *owners)
        common = np.intersect1d(*ends)
        counts = [np.bincount(owner, minlength=len(pieces)) for owner in (*owners, np.searchsorted(bounds, common - 1, "right") - 1, owners[0][a])]

        written, order = [], []
        for side, (ids, end) in enumerate(zip((first, second), ends)):
            group = np.searchsorted(common, end)
            closes = common[group] == end
            written.append(self.tokenizers.written[side][closes.astype(int), ids])
            order.append(group * 2 + side)
        texts = np.concatenate(written)[np.argsort(np.concatenate(order), kind="stable")].tolist()
        after = np.cumsum(counts[0] + counts[1]).tolist()
        groups = ["".join(texts[low:high]) for low, high in zip([0, *after], after)]
        self._append(groups, np.stack(counts, axis=1), first[a] * len(self.tokenizers.second_bytes) + second[b])

    def find(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Text and piece number of each piece of a group of texts, in order."""
        data = texts.data
        cuts = np.flatnonzero((data[1:] == 32) & ~BLANKS[data[:-1]]) + 1
        last, second, third = (data[np.maximum(cuts - back, 0)] for back in (1, 2, 3))
        # No cut behind white space outside ASCII (see token_counts): the first tokenizer can join it to the space.
        blank = (second == 0xC2) & np.isin(last, (0x85, 0xA0)) | np.isin(third, (0xE1, 0xE2, 0xE3)) & np.isin(second, (0x80, 0x81, 0x9A))
        bounds = np.unique(np.concatenate([cuts[~blank], texts.starts]))
        start, stop = bounds[:-1], bounds[1:]
        if not len(start):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        distinct, where, which = np.unique(span_hashes(data, start, stop, fold_case=False), return_index=True, return_inverse=True)
        if len(self.groups) > REMEMBERED_PIECES or len(self.links) > REMEMBERED_TOKENS:
            self.clear()
        keys, raw = distinct.tolist(), data.tobytes()
        fresh = [i for i, key in enumerate(keys) if key not in self.numbers]
        waiting, size = [], 0
        for i in fresh:
            self.numbers[keys[i]] = len(self.groups) + len(waiting)
            waiting.append(raw[start[where[i]] : stop[where[i]]].decode())
            size += len(waiting[-1])
            if size > ENCODED_BYTES:
                self.add(waiting)
                waiting, size = [], 0
        if waiting:
            self.add(waiting)
        numbers = np.fromiter(map(self.numbers.__getitem__, keys), np.int64, len(keys))
        return np.searchsorted(texts.starts, start, "right") - 1, numbers[which]


def _ranges(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers from each begin on, ``length`` of them, one range after another."""
    return np.repeat(begin - np.cumsum(length) + length, length) + np.arange(length.sum())


def aligned_texts(column: pa.Array, pieces: Pieces, digest: bool) -> tuple[dict, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Counts and groups of each text, and its distinct links as (text, id pair, times)."""
    column = pc.if_else(pc.equal(column, ""), pa.scalar(None, column.type), column)
    spaced = pc.binary_join_element_wise(pa.scalar(" ", column.type), column, pa.scalar("", column.type))
    found, groups, links = [], [], []
    for part in text_groups(spaced):
        text, number = pieces.find(part)
        good = np.bincount(text, weights=~pieces.spelled[number], minlength=len(part)) == 0
        text, number = text[good[text]], number[good[text]]
        counts = [np.bincount(text, weights=one, minlength=len(part)) for one in pieces.counts[number].T]
        found.append(np.stack(counts, axis=1).astype(np.int64))
        bounds = np.searchsorted(text, np.arange(len(part) + 1)).tolist()
        names = number.tolist()
        for low, high in zip(bounds, bounds[1:]):
            written = "".join(map(pieces.groups.__getitem__, names[low:high]))[:-1]
            groups.append(hashlib.sha256(written.encode()).hexdigest() if digest and written else written)

        once, times = np.unique(text * len(pieces.groups) + number, return_counts=True)
        text, number = once // max(1, len(pieces.groups)), once % max(1, len(pieces.groups))
        length = pieces.counts[number, 3]
        begin = np.cumsum(pieces.counts[:, 3]) - pieces.counts[:, 3]
        pair = pieces.links[_ranges(begin[number], length)]
        text, times = np.repeat(text, length) + part.first, np.repeat(times, length)
        order = np.lexsort((pair, text))
        text, pair, times = text[order], pair[order], times[order]
        first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (pair[1:] != pair[:-1]))[: len(text)])
        links.append((text[first], pair[first], np.add.reduceat(times, first) if len(first) else times))
    counts = np.concatenate([np.zeros((0, len(COUNTS)), np.int64), *found])
    empty = np.zeros(0, np.int64)
    return (
        {name: counts[:, i] for i, name in enumerate(COUNTS)} | {"groups": groups},
        tuple(np.concatenate([empty, *(one[i] for one in links)]) for i in range(3)),
    )


def _lists(owner: np.ndarray, values: np.ndarray, rows: int, kind: pa.DataType) -> pa.ListArray:
    """One list of values for each row, from values sorted by the row that owns them."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)), pa.int32()), pa.array(values, kind))


def align_tokens(documents: DataFrame, tokenizer_json: str, piece_model: bytes, path: str, digest: bool = False) -> DataFrame:
    """How the tokens of two tokenizers line up in each text.

    ``documents`` has doc_id and text. ``tokenizer_json`` and ``piece_model`` are the
    contents of the tokenizers' files (a few MB, sent to the executors), ``path`` a
    shared folder that doesn't exist yet. Returns doc_id and

    * n_a, n_b: tokens of either side; n_groups: groups of tokens that cover the same
      text and can't be split; n_links: overlapping pairs of tokens;
    * n_best: links whose id pair is the most frequent one in the corpus for its second
      id (ties included); count_sum: the frequencies of all links' id pairs, added up;
    * groups: the groups as ``a1,a2|b1;a3|b2,b3`` in decimal ids, or with ``digest`` the
      SHA-256 of that text in hexadecimal.

    A text that is null, empty or not spelled by the tokens of both sides has no tokens:
    all numbers are 0 and groups is empty. Repeated rows are counted each time. Other
    columns are ignored.
    """
    spark = documents.sparkSession
    Tokenizers(tokenizer_json, piece_model)  # refuses unsuitable ones before any work
    files = spark.sparkContext.broadcast((tokenizer_json, piece_model))
    kind = documents.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in COUNTS)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(Tokenizers(*files.value))
        for number, batch in enumerate(batches):
            rows = len(batch)
            block = (TaskContext.get().partitionId() << 32) + number
            report, (text, pair, times) = aligned_texts(batch.column("text"), pieces, digest)
            pairs, place = np.unique(pair, return_inverse=True)
            totals = np.bincount(place, weights=times, minlength=len(pairs)).astype(np.int64)
            documents_of_block = [
                batch.column("doc_id"),
                *(pa.array(values) for values in report.values()),
                pa.array(np.full(rows, block)),
                _lists(text, place, rows, pa.int32()),
                _lists(text, times, rows, pa.int32()),
                pa.nulls(rows, pa.list_(pa.int64())),
                pa.nulls(rows, pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(documents_of_block, names=names)
            summary = {"block": [block], "pairs": [pairs], "totals": [totals]}
            yield pa.RecordBatch.from_arrays(
                [pa.array(summary[name], column.type) if name in summary else pa.nulls(1, column.type) for name, column in zip(names, documents_of_block)],
                names=names,
            )

    schema = f"doc_id {kind}, {counts}, groups string, block long, places array<int>, times array<int>, pairs array<long>, totals array<long>"
    names = [field.split()[0] for field in schema.split(", ")]
    documents.select("doc_id", "text").mapInArrow(align, schema).write.parquet(path)
    stored = spark.read.schema(schema).parquet(path)

    needed = stored.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "totals")).alias("place", "one"))
    needed = needed.select(F.col("block").alias("of_block"), "place", F.col("one.pairs").alias("pair"), F.col("one.totals").alias("total"))
    of_second = Window.partitionBy(F.col("pair") % _second_size(piece_model))
    frequency = needed.groupBy("pair").agg(F.sum("total").alias("frequency"))
    frequency = frequency.withColumn("best", F.col("frequency") == F.max("frequency").over(of_second))
    values = needed.select("of_block", "place", "pair").join(frequency, "pair").select("of_block", "place", "frequency", "best")

    def rate(rows: pa.Table, values: pa.Table) -> pa.Table:
        place = values.column("place").to_numpy()
        frequency, best = np.zeros((2, len(place)), np.int64)
        frequency[place] = values.column("frequency").to_numpy()
        best[place] = values.column("best").to_numpy()
        places, times = (rows.column(name).combine_chunks() for name in ("places", "times"))
        sums = []
        for value in (best, frequency):
            total = np.append(0, np.cumsum(value[places.flatten().to_numpy()] * times.flatten().to_numpy().astype(np.int64)))
            ends = np.cumsum(pc.list_value_length(places).to_numpy())
            sums.append(np.diff(total[np.append(0, ends)]))
        kept = rows.select(["doc_id", *COUNTS])
        return kept.append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1])).append_column("groups", rows.column("groups"))

    return (
        stored.where("pairs is null").drop("pairs", "totals").groupBy("block").cogroup(values.groupBy("of_block"))
        .applyInArrow(rate, f"doc_id {kind}, {counts}, n_best long, count_sum long, groups string")
    )


def _second_size(piece_model: bytes) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=piece_model).get_piece_size()
