"""Benchmark text inside training documents: found, reported and removed.

The benchmark's items become one suffix automaton over words, which accepts
every run of words of any item. Each document is streamed through it: after each
word, the automaton knows the longest run ending there that some item holds. Runs
of ``WINDOW`` words or more are hits. An item with fewer words counts only as a
whole.

Words are runs of letters a-z, digits and characters outside ASCII; A-Z is read
as a-z. The automaton only sees stretches of a document in which all neighbouring
words are neighbours in some item as well, which no hit can lack.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.words import NOT_ALPHANUMERIC, Texts, Words, find_words, text_groups, window_hashes

WINDOW = 10
#: A document whose hits cover more than this share of its words is emptied.
MAX_COVERAGE = 0.5
#: The automaton is sent to every executor, so the benchmark must stay below this.
MAX_BENCHMARK_BYTES = 64_000_000


class SuffixAutomaton:
    """Suffix automaton of several word sequences.

    A state stands for runs of words that end at the same places of the items.
    ``length`` is the longest of them, and ``link`` leads to the state of the
    longest shorter suffix that occurs at more places.
    """

    def __init__(self, window: int) -> None:
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        #: For each state: items that hold the last ``window`` words of its runs.
        self.items: list[frozenset] = []
        #: For each state: whole items below ``window`` words that end its runs.
        self.whole: list[tuple[tuple[int, str], ...]] = []

    def _copy(self, state: int, word: int, target: int) -> int:
        """Split off the runs of ``target`` that ``state`` reaches by ``word``."""
        copy = len(self.next)
        self.next.append(dict(self.next[target]))
        self.link.append(self.link[target])
        self.length.append(self.length[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        target = self.next[last].get(word)
        if target is not None:  # another item begins alike
            return target if self.length[target] == self.length[last] + 1 else self._copy(last, word, target)
        new = len(self.next)
        self.next.append({})
        self.link.append(0)
        self.length.append(self.length[last] + 1)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            shorter = self.length[target] == self.length[state] + 1
            self.link[new] = target if shorter else self._copy(state, word, target)
        return new

    @classmethod
    def of(cls, items: list[tuple[str, list[int]]], window: int) -> SuffixAutomaton:
        """Automaton of (item id, words)."""
        made = cls(window)
        for _, words in items:
            last = 0
            for word in words:
                last = made._extend(last, word)
        holders: list[set[str]] = [set() for _ in made.next]
        ends: list[list[tuple[int, str]]] = [[] for _ in made.next]
        for item, words in items:
            state = 0
            for word in words:
                state = at = made.next[state][word]
                while at > 0 and item not in holders[at]:
                    holders[at].add(item)
                    at = made.link[at]
            if 0 < len(words) < window:
                ends[state].append((len(words), item))
        made.items = [frozenset()] * len(made.next)
        made.whole = [()] * len(made.next)
        for state in sorted(range(1, len(made.next)), key=made.length.__getitem__):
            link = made.link[state]
            if made.length[state] >= window:
                made.items[state] = made.items[link] if made.length[link] >= window else frozenset(holders[state])
            made.whole[state] = (*made.whole[link], *ends[state])
        return made

    def hits(self, words: list[int]) -> Iterator[tuple[int, int, frozenset | set]]:
        """(first word, word after the last, items) for each place where a hit ends."""
        state = matched = 0
        for place, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            if matched >= self.window:
                yield place + 1 - matched, place + 1, self.items[state]
            for length, item in self.whole[state]:
                if length <= matched:
                    yield place + 1 - length, place + 1, {item}


class Benchmark:
    """The automaton with what finds its words in a document."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW) -> None:
        hashes: list[np.ndarray] = [np.zeros(0, np.uint64)] * len(items)
        for group in text_groups(pa.array([text for _, text in items], pa.string())):
            words = find_words(group, separators=NOT_ALPHANUMERIC)
            cuts = np.searchsorted(words.text, np.arange(len(group) + 1))
            for i in range(len(group)):
                hashes[group.first + i] = words.hash[cuts[i] : cuts[i + 1]]
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
        self.pairs = np.unique(np.concatenate([np.zeros(0, np.uint64), *(window_hashes(h, 2) for h in hashes)]))
        self.shortest = min([window, *(len(h) for h in hashes if len(h))])
        self.automaton = SuffixAutomaton.of(
            [(item, np.searchsorted(self.vocabulary, h).tolist()) for (item, _), h in zip(items, hashes)], window
        )

    def find(self, words: Words) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Whether each word is hit, and the items found in each text that has any."""
        hit, found = np.zeros(len(words.hash), bool), {}
        known = np.isin(words.hash, self.vocabulary)
        joined = np.zeros(len(known) + 1, bool)  # with the word before
        if len(known) > 1:
            joined[1:-1] = known[1:] & known[:-1] & (words.text[1:] == words.text[:-1])
            at = np.flatnonzero(joined)
            pairs = window_hashes(words.hash, 2)[at - 1]
            joined[at] = np.isin(pairs, self.pairs)
        start = np.flatnonzero(known & ~joined[:-1])
        end = np.flatnonzero(known & ~joined[1:]) + 1
        long = end - start >= self.shortest
        for first, stop in zip(start[long].tolist(), end[long].tolist()):
            run = np.searchsorted(self.vocabulary, words.hash[first:stop]).tolist()
            for a, b, items in self.automaton.hits(run):
                hit[first + a : first + b] = True
                found.setdefault(int(words.text[first]), set()).update(items)
        return hit, found


def _cut(texts: Texts, words: Words, hit: np.ndarray) -> dict[int, str]:
    """Texts that have hits, without the words from each hit's first to its last."""
    left, raw = {}, texts.data.tobytes()
    for text in np.unique(words.text[hit]).tolist():
        own = slice(*np.searchsorted(words.text, (text, text + 1)))
        flags = np.concatenate([[False], hit[own], [False]])
        begins = words.start[own][np.flatnonzero(flags[1:-1] & ~flags[:-2])].tolist()
        ends = words.end[own][np.flatnonzero(flags[1:-1] & ~flags[2:])].tolist()
        edges = zip([int(texts.starts[text]), *ends], [*begins, int(texts.starts[text + 1])])
        left[text] = b"".join(raw[a:b] for a, b in edges).decode()
    return left


def without_hits(texts: Texts, words: Words, hit: np.ndarray, benchmark: Benchmark) -> dict[int, str]:
    """Texts that had hits, without them.

    What then stands side by side is searched again, until nothing is found.
    """
    left = _cut(texts, words, hit)
    changed = left
    while changed:
        order, again = list(changed), {}
        for group in text_groups(pa.array(list(changed.values()), pa.string())):
            found = find_words(group, separators=NOT_ALPHANUMERIC)
            again.update({order[group.first + i]: text for i, text in _cut(group, found, benchmark.find(found)[0]).items()})
        left.update(again)
        changed = again
    return left


def read_benchmark(items: DataFrame, window: int = WINDOW, item_id: str = "item_id", text: str = "text") -> Benchmark:
    """Build the automaton from a table of items, refusing one too large to broadcast."""
    items = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), F.coalesce(text, F.lit("")))
    size = items.agg(F.coalesce(F.sum(F.octet_length(items.columns[1])), F.lit(0))).first()[0]
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; split it and clean with one part after another")
    return Benchmark(sorted(map(tuple, items.distinct().collect())), window)


FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


def match_benchmark(
    documents: DataFrame,
    items: DataFrame,
    text: str = "text",
    keep: list[str] | None = None,
    cleaned: str | None = "clean_text",
    window: int = WINDOW,
    max_coverage: float = MAX_COVERAGE,
) -> DataFrame:
    """Find runs of ``window`` words that a document shares with a benchmark item.

    Returns the columns ``keep`` (all by default), n_words, n_hit (words inside a
    shared run), items (ids of the items found, sorted as strings) and, unless
    ``cleaned`` is None, the text without the shared runs under that name. If
    they cover more than ``max_coverage`` of the words, the cleaned text is empty.
    Null has no words. Items without words match nothing, an item without an id
    has the id "", and input columns with the name of a result are replaced.
    """
    made = [*FOUND, *([T.StructField(cleaned, T.StringType())] if cleaned else [])]
    keep = [name for name in (documents.columns if keep is None else keep) if name not in {f.name for f in made}]
    schema = T.StructType([*documents.select(keep).schema, *made])
    sent = documents.sparkSession.sparkContext.broadcast(read_benchmark(items, window))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = sent.value
        for batch in batches:
            n_words, n_hit, found, texts = [], [], [], []
            for group in text_groups(batch.column(text)):
                words = find_words(group, separators=NOT_ALPHANUMERIC)
                hit, items_of = benchmark.find(words)
                total = np.bincount(words.text, minlength=len(group))
                hits = np.bincount(words.text[hit], minlength=len(group))
                n_words.extend(total.tolist())
                n_hit.extend(hits.tolist())
                found.extend(sorted(items_of.get(i, ())) for i in range(len(group)))
                if cleaned:
                    left = without_hits(group, words, hit, benchmark)
                    raw, at = group.data.tobytes(), group.starts.tolist()
                    texts.extend(
                        "" if hits[i] > max_coverage * total[i] else left[i] if i in left else raw[at[i] : at[i + 1]].decode()
                        for i in range(len(group))
                    )
            columns = [*(batch.column(name) for name in keep), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64())]
            columns.append(pa.array(found, pa.list_(pa.string())))
            if cleaned:
                columns.append(pa.array(texts, pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return documents.mapInArrow(match, schema)


def without_benchmark(documents: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """Documents with the passages of the benchmark taken out of their texts.

    One that consists of them for the most part goes. All others keep their row,
    and those without a passage their text as it was.
    """
    others = F.struct(*(name for name in documents.columns if name != text)).alias("others")
    found = match_benchmark(documents.select(others, text), items, text)
    left = found.where("n_hit = 0 or clean_text != ''").withColumn(text, F.when(F.col("n_hit") > 0, F.col("clean_text")).otherwise(F.col(text)))
    return left.select(*(text if name == text else F.col("others")[name].alias(name) for name in documents.columns))


def benchmark_overlap(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Contamination report: per document the words, hit words and items found,
    with a SHA-256 digest of the comma-joined item ids."""
    found = match_benchmark(documents.select("doc_id", "text"), items, keep=["doc_id"], cleaned=None)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
