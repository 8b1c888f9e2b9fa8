"""Similarity join of texts on their word shingles, exact for a Jaccard limit.

Two texts link when their sets of distinct shingles have a Jaccard similarity of
``percent`` or more; the result is the connected component of each text.

A text that links with another lacks at most ``100 - percent`` per cent of its own
shingles in it. Everything here follows from that:

1. Texts with equal sets count as one from the start.
2. A set drops out if too many of its shingles occur in no other set. Looking at
   the lowest-hashed shingles, half more than a set may lack, settles that for
   nearly all texts that resemble no other. Extra shingles of a linked set can
   push shared ones out of its lowest, so the share a set may lack is rounded up.
3. What is left is put in one global order, common shingles first. Linked sets
   must share one of their last, rarest ones, as many as a set may lack and one
   more. Each such shingle names a leader, the smallest set that has it, and the
   sets that follow one leader form a group. Linked sets always share a group.
4. Every set is compared with its leaders. Only sets that don't link with their
   leader are then searched for in the group, since the others are one component
   already. The group's sets form a prefix tree: a search shares the overlap
   found so far between sets that begin alike and leaves a branch when what
   remains of it is too short.

A large group is cut into blocks of bounded size, and every pair of blocks that
holds a search is a task of its own. Nothing is capped or sampled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.words import U64, find_words, mix, shingles, text_groups
from tidemark.session import checkpoint_root

#: Bytes of text whose shingles are made at once; a worker keeps the memory that this takes.
GROUP_BYTES = 500_000
WIDTH = 5
PERCENT = 80
#: Shingles that a block of a large group has in its tree, and in its searches.
TREE_SHINGLES = 200_000
SEARCH_SHINGLES = 10_000
PREFIX_BITS = 20
ALONE = 2047


def _sets(column: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each group of texts: set sizes, set keys, and all shingles by text and hash.

    The key is a sum over the set, so equal sets have equal keys; the key of an
    empty set is 0.
    """
    for group in text_groups(column, GROUP_BYTES):
        hashes, text = shingles(find_words(group), len(group), width)
        size = np.bincount(text, minlength=len(group))
        sums = np.concatenate([np.zeros(1, U64), np.cumsum(mix(hashes ^ U64(WIDTH)))])
        ends = np.cumsum(size)
        yield size, (sums[ends] - sums[ends - size]).view(np.int64), hashes.view(np.int64)


def set_sizes(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """Columns doc_id and text_key as given, set_key and n_shingles of each text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(size, key) for size, key, _ in _sets(batch.column("text"), width)]
            size, key = (np.concatenate([np.zeros(0, np.int64), *column]) for column in (zip(*parts) if parts else ((), ())))
            columns = [batch.column("doc_id"), batch.column("text_key"), pa.array(key), pa.array(size)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "set_key", "n_shingles"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text_key", "text").mapInArrow(
        measure, f"doc_id {kind}, text_key long, set_key long, n_shingles long"
    )


def set_shingles(documents: DataFrame, width: int = WIDTH, lowest: int = 100) -> DataFrame:
    """The set of each text as set_key and shingles, an array sorted by hash.

    With a lower ``lowest``, the array has only so many per cent of the set, and one more.
    """

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, key, hashes in _sets(batch.column("text"), width):
                place = np.arange(len(hashes)) - np.repeat(np.cumsum(size) - size, size)
                taken = np.minimum(size, size * lowest // 100 + 1)
                ends = np.concatenate([[0], np.cumsum(taken)]).astype(np.int32)
                arrays = pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[place < np.repeat(taken, size)]))
                yield pa.RecordBatch.from_arrays([pa.array(key), arrays], names=["set_key", "shingles"])

    return documents.select("text").mapInArrow(spell, "set_key long, shingles array<long>")


class PrefixTree:
    """Sets in one global order of their elements, stored by common beginnings.

    A node has the elements that its sets share beyond those of its parent, the
    sets that end with them, and the smallest and largest size of a set at or
    below it.
    """

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.elements = np.unique(np.concatenate([np.zeros(0, np.int64), *sets]))
        rows = [np.searchsorted(self.elements, one) for one in sets]
        order = sorted(range(len(sets)), key=lambda i: rows[i].astype(">u4").tobytes())
        self.root = [np.zeros(0, np.int64), [], [], 0, 0]
        path, previous = [(self.root, 0)], np.zeros(0, np.int64)
        for i in order:
            row = rows[i]
            both = min(len(row), len(previous))
            differ = np.flatnonzero(row[:both] != previous[:both])
            shared = int(differ[0]) if len(differ) else both
            while path[-1][1] > shared and path[-2][1] >= shared:
                path.pop()
            node, depth = path[-1]
            if depth > shared:  # the beginning ends inside this node: split it
                keep = len(node[0]) - (depth - shared)
                node[1], node[2] = [[node[0][keep:], node[1], node[2], 0, 0]], []
                node[0] = node[0][:keep]
                path[-1] = node, shared
            if len(row) > shared:
                child = [row[shared:], [], [], 0, 0]
                node[1].append(child)
                path.append((child, len(row)))
            path[-1][0][2].append(i)
            previous = row
        self._measure()

    def _measure(self) -> None:
        stack = [(self.root, 0, False)]
        while stack:
            node, above, done = stack.pop()
            depth = above + len(node[0])
            if not done:
                stack += [(node, above, True), *((child, depth, False) for child in node[1])]
                continue
            sizes = [depth] * bool(node[2]) + [size for child in node[1] for size in child[3:]]
            node[3], node[4] = min(sizes, default=0), max(sizes, default=0)

    def search(self, one: np.ndarray, percent: int) -> Iterator[int]:
        """Numbers of the stored sets whose Jaccard similarity with ``one`` is enough."""
        has = np.zeros(len(self.elements) + 1, bool)
        at = np.searchsorted(self.elements, one)
        has[at[np.append(self.elements, -1)[at] == one]] = True
        stack = [(self.root, 0, 0)]
        while stack:
            node, depth, overlap = stack.pop()
            elements, children, ends, smallest, largest = node
            if 100 * len(one) < percent * smallest or 100 * largest < percent * len(one):
                continue
            depth += len(elements)
            overlap += int(np.count_nonzero(has[elements]))
            # At best, all that is left of the largest set below is shared as well.
            if 100 * (overlap + largest - depth) < percent * (len(one) + depth - overlap):
                continue
            if 100 * overlap >= percent * (depth + len(one) - overlap):
                yield from ends
            stack += [(child, depth, overlap) for child in children]


def _links_in_block(block: pa.Table, percent: int) -> pa.Table:
    """Links between the searched sets of a block and its stored ones.

    Stored sets that link with the leader count as one, and of several links that
    join the same sets only the first is returned.
    """
    searched = block.column("searched").to_numpy(zero_copy_only=False)
    linked = block.column("linked").to_numpy(zero_copy_only=False)
    keys = block.column("set_key").to_pylist()
    arrays = block.column("shingles").combine_chunks()
    sets = np.split(arrays.flatten().to_numpy(), np.cumsum(pc.list_value_length(arrays).to_numpy())[:-1])
    stored = np.flatnonzero(~searched).tolist()
    tree = PrefixTree([sets[i] for i in stored])
    parent: dict[int, int] = {}

    def top(key: int) -> int:
        while parent.get(key, key) != key:
            key = parent[key]
        return key

    leader = block.column("leader")[0].as_py()
    parent.update({keys[i]: leader for i in stored if linked[i] and keys[i] != leader})
    links = []
    for i in np.flatnonzero(searched).tolist():
        for found in tree.search(sets[i], percent):
            a, b = top(keys[i]), top(keys[stored[found]])
            if a != b:
                parent[a] = b
                links.append((keys[i], keys[stored[found]]))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def link_sets(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links (a, b) that join all sets with enough similarity into components.

    ``sets`` has set_key, shingles, an array in the global order, and keys, those of
    its shingles of which linked sets share one.
    """
    rare = sets.select("set_key", F.explode("keys").alias("shingle"))
    leaders = rare.groupBy("shingle").agg(F.min("set_key").alias("leader"), F.max("set_key").alias("last")).where("leader != last")
    follows = rare.join(leaders, "shingle").select("leader", "set_key").distinct()
    of_leader = sets.select(F.col("set_key").alias("leader"), F.col("shingles").alias("led"))
    both = F.size(F.array_intersect("shingles", "led"))
    compared = (
        follows.join(sets.select("set_key", "shingles"), "set_key")
        .join(of_leader, "leader")
        .select("leader", "set_key", "shingles", (100 * both >= percent * (F.size("shingles") + F.size("led") - both)).alias("linked"))
        .checkpoint()
    )
    direct = compared.where("linked and leader != set_key").select(F.col("leader").alias("a"), F.col("set_key").alias("b"))

    sizes = compared.groupBy("leader").agg(
        F.ceil(F.sum(F.size("shingles")) / TREE_SHINGLES).cast("int").alias("blocks"),
        F.ceil(F.sum(F.when(~F.col("linked"), F.size("shingles"))) / SEARCH_SHINGLES).cast("int").alias("searches"),
    )
    grouped = compared.join(sizes.where("searches > 0"), "leader")
    own = lambda number: F.pmod(F.xxhash64("set_key"), F.col(number)).cast("int")
    every = lambda number: F.explode(F.sequence(F.lit(0), F.col(number) - 1))
    common = ["leader", "set_key", "shingles", "linked"]
    stored = grouped.select(*common, F.lit(False).alias("searched"), own("blocks").alias("block"), every("searches").alias("search"))
    wanted = grouped.where("not linked").withColumn("search", own("searches"))
    wanted = wanted.select(*common, F.lit(True).alias("searched"), every("blocks").alias("block"), "search")
    found = stored.union(wanted).groupBy("leader", "block", "search").applyInArrow(lambda block: _links_in_block(block, percent), "a long, b long")
    return direct.union(found)


def similar_documents(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Group documents whose word shingles are alike.

    Returns for each row of ``documents``:

    * doc_id;
    * n_shingles: size of its set of distinct shingles of ``width`` words, with
      A-Z read as a-z;
    * component_id: the smallest doc_id that links of at least ``percent`` Jaccard
      similarity reach from it;
    * text_key: a hash of its text;
    * is_first: whether it stands for its group, which only the rows equal to one
      doc_id and text do.

    A text of fewer words has its word sequence as its one shingle. A text without
    words, null included, links with nothing. Rows with equal ids but different
    texts are documents of their own, and a null id is the smallest only in a
    group that has no other.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    sizes = set_sizes(texts, width).checkpoint()
    spare = 100 - percent
    lowest = set_shingles(texts, width, spare + spare // 2).select("set_key", F.explode("shingles").alias("shingle"))
    # 48 bits of a shingle do here: should two shingles become one, they only seem shared,
    # which keeps a set in. The cleared bits take no room when the rows are shuffled.
    lowest = lowest.withColumn("shingle", F.col("shingle").bitwiseAND(F.lit(-1 << 16)))
    owners = lowest.groupBy("shingle").agg(F.min("set_key").alias("set_key"), F.max("set_key").alias("last"))
    alone = owners.where("set_key = last").groupBy("set_key").agg(F.count("*").alias("alone"))
    distinct = sizes.where("n_shingles > 0").groupBy("set_key", "n_shingles").agg(F.min("text_key").alias("text_key"))
    resembling = distinct.join(alone, "set_key", "left").where(f"coalesce(alone, 0) <= (n_shingles * {spare} + 99) div 100")

    wanted = resembling.select("text_key").checkpoint()
    # Most texts are not wanted, and their keys' first bits keep them out of the shuffle.
    likely = texts.join(F.broadcast(_key_bits(wanted)), _bits(F.col("text_key")) == F.col("bits"), "left_semi")
    chosen = likely.join(wanted, "text_key", "left_semi").dropDuplicates(["text_key"])
    sets = _in_common_order(set_shingles(chosen, width).checkpoint(), spare).checkpoint()
    components = connected_components(link_sets(sets, percent)).toDF("set_key", "component")
    joined = sizes.join(components, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    own = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")
    firsts = joined.where("n_shingles > 0").groupBy("component").agg(F.min(own).alias("first"))
    return joined.join(firsts, "component", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("first.doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
        "text_key",
        ((F.col("n_shingles") == 0) | (own == F.col("first"))).alias("is_first"),
    )


def _in_common_order(sets: DataFrame, spare: int) -> DataFrame:
    """Sets with their shingles in one global order, and the keys among the last ones.

    The order goes by the number of sets that have a shingle, most first, and then
    by hash. Both are in one number: 11 bits fall with the logarithm of that number
    from ``ALONE``, which stands for a single set, and 52 bits are the hash.
    """
    members = sets.select("set_key", F.explode("shingles").alias("shingle"))
    rank = ALONE - F.least(F.lit(ALONE), F.floor(F.log2(F.count("*")) * 40))
    ranks = members.groupBy("shingle").agg(rank.cast("long").alias("rank"))
    placed = F.shiftleft("rank", 52).bitwiseOR(F.shiftrightunsigned("shingle", 12))
    ordered = members.join(ranks, "shingle").groupBy("set_key").agg(F.sort_array(F.collect_list(placed)).alias("shingles"))
    rare = F.slice("shingles", -(F.expr(f"size(shingles) * {spare} div 100").cast("int") + 1), F.size("shingles"))
    return ordered.withColumn("keys", F.filter(rare, lambda x: F.shiftright(x, 52) < ALONE))


def one_of_each_group(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Documents without near-copies: of each group, the one with the smallest id.

    Rows that repeat a doc_id and text stay once. Documents without words are no
    copies of each other.
    """
    groups = similar_documents(documents, width, percent).select("doc_id", "text_key", "is_first").checkpoint()
    counted = groups.groupBy("doc_id", "text_key").agg(F.max("is_first").alias("is_first"), F.count("*").alias("rows"))
    settled = "is_first and rows = 1"
    firsts = counted.where("is_first").select(F.col("doc_id").alias("first_id"), "text_key")
    # The documents can have columns of these names too.
    is_first = F.col("doc_id").eqNullSafe(firsts["first_id"]) & (F.xxhash64("text") == firsts["text_key"])
    bits = _key_bits(counted.where(f"not ({settled})"))
    has_bits = _bits(F.xxhash64("text")) == bits["bits"]
    # Only texts that begin like the key of a copy have to meet the list of those that stay.
    unsettled = documents.join(F.broadcast(bits), has_bits, "left_semi")
    kept = unsettled.join(firsts, is_first, "left_semi").dropDuplicates(["doc_id", "text"])
    return documents.join(F.broadcast(bits), has_bits, "left_anti").union(kept)


def _bits(key: Column) -> Column:
    return F.shiftright(key, 64 - PREFIX_BITS)


def _key_bits(texts: DataFrame) -> DataFrame:
    """First bits of the texts' keys: a million values at most, whatever the corpus."""
    return texts.select(_bits(F.col("text_key")).alias("bits")).distinct()
