"""Near-duplicate groups by exact Jaccard similarity of word shingles.

The join works on distinct shingle sets, so any number of equal texts costs
as much as one:

1. Count how common shingles are in a table of fixed size.
2. Every set emits its rarest shingles, as many as guarantee that two similar
   sets share one (prefix filter).  Shingles with a single set vanish.
3. Sets that share shingles are gathered into leaves of bounded size.  Two leaves
   meet only with the sets that share a rare shingle and a size across them.
4. Leaves are compared as signature trees: nodes hold OR-combined bitmaps and
   size ranges, and a dual traversal drops node pairs whose largest possible
   overlap is too small.  Only bitmaps travel for this; the texts they do not
   rule out follow and are counted exactly.  Sets already connected inside the
   comparison are not compared again, so a group of many near copies yields a
   spanning forest, not all of its pairs.
5. Links become groups as connected components.

Similarity is compared in whole numbers: ``100 * |A & B| >= percent * |A | B|``.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.llm import words
from crease.llm.components import connected_components
from crease.session import stage

_BUCKETS = 1 << 21
_BLOCK = 1 << 13
_BITS = 2048
_NODE = 16
_LEAF_WEIGHT = 1 << 21
_SET_WEIGHT = 256
_GATHERINGS = 2
_FILTER = 1 << 20

_SETS = "doc long, n_shingles long, hi long, lo long, bits binary, block int, counts binary"
_PREFIX = "token long, hi long, n long"
_MEETING = "pair long, side int, doc long"
_EDGES = "a long, b long"


def _bitmap(shingles: np.ndarray) -> bytes:
    marks = np.zeros(_BITS, bool)
    marks[(shingles >> np.uint64(40)) % np.uint64(_BITS)] = True
    return np.packbits(marks).tobytes()


def _describe(size: int) -> Callable:
    """One row per text (set size, 128-bit identity, bitmap), then bucket counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_BUCKETS, np.int64)
        schema = pa.schema([("doc", pa.int64()), ("n_shingles", pa.int64()), ("hi", pa.int64()), ("lo", pa.int64()), ("bits", pa.binary()), ("block", pa.int32()), ("counts", pa.binary())])
        for batch in batches:
            sizes, ids, bits = np.zeros(len(batch), np.int64), np.zeros((len(batch), 2), np.uint64), []
            for row, shingles in words.shingle_sets(batch.column(1), size):
                sizes[row] = len(shingles)
                ids[row] = divmod(xxhash.xxh3_128_intdigest(shingles.tobytes()), 1 << 64)
                bits.append(_bitmap(shingles))
                np.add.at(counts, (shingles % np.uint64(_BUCKETS)).astype(np.int64), 1)
            none = pa.nulls(len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(ids[:, 0].view(np.int64)), pa.array(ids[:, 1].view(np.int64)), pa.array(bits, pa.binary()), none.cast(pa.int32()), none.cast(pa.binary())], schema=schema)
        if counts.any():
            blocks = [zlib.compress(x.tobytes(), 1) for x in counts.reshape(-1, _BLOCK)]
            none = pa.nulls(len(blocks)).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([none, none, none, none, pa.nulls(len(blocks), pa.binary()), pa.array(range(len(blocks)), pa.int32()), pa.array(blocks, pa.binary())], schema=schema)

    return run


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            total[block] = total.get(block, 0) + np.frombuffer(zlib.decompress(counts), np.int64)
    if total:
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array([zlib.compress(x.tobytes(), 1) for x in total.values()], pa.binary())], ["block", "counts"])


def _commonness(described: DataFrame) -> np.ndarray:
    """How common each bucket of shingles is, one byte on a logarithmic scale.

    The table has a fixed number of buckets whatever the corpus holds.
    """
    parts = described.where("block is not null").select("block", "counts")
    parts = parts.mapInArrow(_add_counts, "block int, counts binary").repartition(16, "block").mapInArrow(_add_counts, "block int, counts binary")
    out = np.zeros(_BUCKETS, np.int64)
    for row in parts.toLocalIterator():
        out[row.block * _BLOCK : (row.block + 1) * _BLOCK] = np.frombuffer(zlib.decompress(row.counts), np.int64)
    return np.minimum(255, 8 * np.log2(out + 1)).astype(np.uint8)


def _prefixes(size: int, percent: int, common: np.ndarray) -> Callable:
    """The rarest shingles of each set; similar sets share at least one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            tokens, lengths, his, ns = [], [], [], []
            for _, shingles in words.shingle_sets(batch.column(1), size):
                n = len(shingles)
                digest = xxhash.xxh3_128_intdigest(shingles.tobytes())
                if not n or digest in seen:
                    continue
                seen.add(digest)
                keep = n - -(-percent * n // 100) + 1
                rank = common[(shingles % np.uint64(_BUCKETS)).astype(np.int64)].astype(np.uint64)
                order = np.argsort((rank << np.uint64(56)) | (shingles >> np.uint64(8)), kind="stable")
                tokens.append(shingles[order[:keep]])
                lengths.append(keep)
                his.append(digest >> 64)
                ns.append(n)
            if tokens:
                spread = lambda x: pa.array(np.repeat(np.array(x, np.uint64).view(np.int64), lengths))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(tokens).view(np.int64)), spread(his), spread(ns)], ["token", "hi", "n"])

    return run


class _Tree:
    """Two levels over sets ordered by size; rows are ``doc, n, bits, set``."""

    def __init__(self, rows: list[tuple]):
        docs, n, bits, self.sets = zip(*sorted(rows, key=lambda row: row[1]))
        self.docs, self.n = np.array(docs, np.int64), np.array(n, np.int64)
        self.bits = np.frombuffer(b"".join(bits), np.uint64).reshape(len(n), -1)
        #: Shingles that fall on a bit another one has set already.
        self.hidden = self.n - np.bitwise_count(self.bits).sum(1, dtype=np.int64)
        cuts = np.arange(0, len(n), _NODE)
        self.node_bits = np.bitwise_or.reduceat(self.bits, cuts)
        self.node_hidden = np.maximum.reduceat(self.hidden, cuts)
        self.low, self.high = self.n[cuts], np.maximum.reduceat(self.n, cuts)


def _most(bits_a, hidden_a, n_a, bits_b, hidden_b, n_b) -> np.ndarray:
    """Largest overlap that bitmaps and sizes allow, for each a and each b."""
    common = np.bitwise_count(bits_a[:, None] & bits_b[None]).sum(2, dtype=np.int64)
    return np.minimum(common + np.minimum(hidden_a[:, None], hidden_b[None]), np.minimum(n_a[:, None], n_b[None]))


def _close(a: _Tree, b: _Tree, percent: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Dual traversal: places of two nodes and which of their sets may link."""
    enough = lambda overlap, total: (100 + percent) * overlap >= percent * total
    nodes = enough(_most(a.node_bits, a.node_hidden, a.high, b.node_bits, b.node_hidden, b.high), a.low[:, None] + b.low)
    for x, y in np.argwhere(nodes) * _NODE:
        if a is b and y < x:
            continue
        i, j = slice(x, x + _NODE), slice(y, y + _NODE)
        near = enough(_most(a.bits[i], a.hidden[i], a.n[i], b.bits[j], b.hidden[j], b.n[j]), a.n[i][:, None] + b.n[j])
        if a is b and x == y:
            near = np.triu(near, 1)
        if near.any():
            yield x, y, near


def _links(a: _Tree, b: _Tree, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between two leaves, or within one."""
    shift = 0 if a is b else len(a.n)
    group, found = np.arange(shift + len(b.n)), []
    for x, y, near in _close(a, b, percent):
        apart = group[x : x + _NODE][: near.shape[0], None] != group[y + shift : y + shift + _NODE][: near.shape[1]]
        for p, q in np.argwhere(near & apart) + [x, y]:
            if group[p] == group[q + shift]:
                continue
            small, large = (a.sets[p], b.sets[q]) if a.n[p] < b.n[q] else (b.sets[q], a.sets[p])
            at = np.minimum(np.searchsorted(large, small), len(large) - 1)
            if (100 + percent) * int((large[at] == small).sum()) >= percent * int(a.n[p] + b.n[q]):
                found.append((int(a.docs[p]), int(b.docs[q])))
                group[group == group[q + shift]] = group[p]
    return found


def _trees(rows: Iterator[tuple]) -> Iterator[tuple[int, _Tree, _Tree]]:
    """Rows ``pair, side, doc, n, bits, set``, sorted by pair, as two trees.

    Where all rows are on one side, that tree meets itself.
    """
    for pair, members in groupby(rows, key=lambda row: row[0]):
        sides = ([], [])
        for _, side, *row in members:
            sides[side].append(row)
        trees = [_Tree(side) for side in sides if side]
        yield pair, trees[0], trees[-1]


def _meet(percent: int) -> Callable:
    """Documents whose bitmaps allow a link with another one of their pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((*row, None) for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for pair, a, b in _trees(rows):
            left = np.zeros(len(a.n), bool)
            right = left if a is b else np.zeros(len(b.n), bool)
            for x, y, near in _close(a, b, percent):
                left[x : x + _NODE] |= near.any(1)
                right[y : y + _NODE] |= near.any(0)
            docs = [a.docs[left]] if a is b else [a.docs[left], b.docs[right]]
            side = np.repeat(np.arange(len(docs), dtype=np.int32), [len(x) for x in docs])
            if len(side):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(side), pair)), pa.array(side), pa.array(np.concatenate(docs))], ["pair", "side", "doc"])

    return run


def _compare(size: int, percent: int) -> Callable:
    """Links between the texts of each pair, given in rows sorted by pair."""

    def read(batch: pa.RecordBatch) -> Iterator[tuple]:
        pairs, sides, docs = (batch.column(i).to_pylist() for i in range(3))
        for k, shingles in words.shingle_sets(batch.column(3), size):
            yield pairs[k], sides[k], docs[k], len(shingles), _bitmap(shingles), shingles

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, a, b in _trees(row for batch in batches for row in read(batch)):
            if found := _links(a, b, percent):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])

    return run


def _only(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows of the given documents and a few others, without a shuffle.

    What is broadcast are hashed ids, at most ``_FILTER`` of them.
    """
    hashed = F.pmod(F.xxhash64("doc"), F.lit(_FILTER)).alias("hashed")
    return rows.withColumn("hashed", hashed).join(F.broadcast(docs.select(hashed).distinct()), "hashed", "left_semi").drop("hashed")


def drop_documents(docs: DataFrame, dropped: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """``docs`` without those whose id is in ``dropped``.

    Only documents that share a hashed id with a dropped one are shuffled; what
    is broadcast are these hashed ids, at most ``_FILTER`` of them.
    """
    hashed = lambda column: F.pmod(F.xxhash64(column.cast("long")), F.lit(_FILTER))
    ids = dropped.select(F.col(doc_id).alias("__dropped"))
    marks = F.broadcast(ids.select(hashed(F.col("__dropped")).alias("__mark")).distinct())
    marked = hashed(F.col(doc_id)) == F.col("__mark")
    unsure = docs.join(marks, marked, "left_semi").join(ids, F.col(doc_id) == F.col("__dropped"), "left_anti")
    return docs.join(marks, marked, "left_anti").unionByName(unsure)


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group the documents whose shingle sets are at least ``percent`` similar.

    Texts are taken whole, with A-Z lower-cased.  Returns one row per document:
    ``doc_id``, ``n_shingles`` (distinct shingles) and ``component_id``, the
    smallest ``doc_id`` reachable through links, itself included.  Texts with
    too few words form one shingle of all their words; null, empty and blank
    texts have no shingles and stay alone.  Equal texts share a group.  Other
    columns of ``docs`` are ignored, whatever their names; an empty table gives
    an empty table.  ``doc_id`` must be unique and not null.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    described = stage(texts.mapInArrow(_describe(words_per_shingle), _SETS), "shingle-sets")
    sets = described.where("doc is not null").select("doc", "n_shingles", "hi", "lo")
    classes = stage(sets.where("n_shingles > 0").groupBy("hi", "lo").agg(F.min("doc").alias("head")), "set-classes")

    prefixes = texts.mapInArrow(_prefixes(words_per_shingle, percent, _commonness(described)), _PREFIX)
    # Of the sets with a shingle, one of similar size must come next before or after in order of size.
    by_size = Window.partitionBy("token").orderBy("n", "hi")
    similar = (100 * F.lag("n").over(by_size) >= percent * F.col("n")) | (100 * F.col("n") >= percent * F.lead("n").over(by_size))
    cells = prefixes.repartition("token").distinct().withColumn("similar", similar).where("similar")
    # Half of an identity is enough here: two sets that share it only both become candidates.
    cells = stage(cells.join(classes.select("hi", "head"), "hi").select("token", F.col("head").alias("doc"), "n"), "shared-shingles")

    # Sets that share shingles, directly or through others, go to one leaf.  Where that would be too
    # large, the sets with the same least shingle do, cut by a hash if they are still too many.
    own = cells.groupBy("doc").agg(F.min("token").alias("own"), F.first("n").alias("n"))
    places = own.select("doc", F.col("own").alias("near"))
    for _ in range(_GATHERINGS):
        reach = cells.join(places, "doc").groupBy("token").agg(F.min("near").alias("near"))
        places = cells.join(reach, "token").groupBy("doc").agg(F.min("near").alias("near"))
    places = stage(places.join(own, "doc"), "set-places")
    weight = F.sum(F.col("n") + _SET_WEIGHT) / _LEAF_WEIGHT
    large = places.groupBy("near").agg(weight.alias("all")).where(F.col("all") > 1)
    cut = places.join(large, "near", "left_semi").groupBy("near", "own").agg(F.ceil(weight).alias("parts"))
    leaf = F.xxhash64("near", F.when(F.col("parts").isNotNull(), F.xxhash64("own", F.pmod(F.xxhash64("doc"), F.col("parts")))))
    places = stage(places.join(cut, ["near", "own"], "left").select("doc", leaf.alias("leaf")), "set-leaves")

    # A document meets another leaf if that holds one of its rare shingles in a set of similar size.
    held = stage(cells.join(places, "doc").select("token", "leaf", "doc", "n"), "leaf-shingles")
    others = held.groupBy("token", F.col("leaf").alias("other")).agg(F.min("n").alias("low"), F.max("n").alias("high"))
    similar = (100 * F.col("high") >= percent * F.col("n")) & (100 * F.col("n") >= percent * F.col("low"))
    meetings = held.join(others, "token").where((F.col("leaf") != F.col("other")) & similar).select("doc", "leaf", "other").distinct()
    pair = F.xxhash64(F.least("leaf", "other"), F.greatest("leaf", "other")).alias("pair")
    meetings = meetings.select(pair, (F.col("leaf") > F.col("other")).cast("int").alias("side"), "doc")
    meetings = meetings.unionByName(places.select(F.col("leaf").alias("pair"), F.lit(0).alias("side"), "doc"))

    bitmaps = _only(described.where("doc is not null").select("doc", "n_shingles", "bits"), places)
    trees = meetings.join(bitmaps, "doc").select("pair", "side", "doc", "n_shingles", "bits")
    near = stage(trees.repartition("pair").sortWithinPartitions("pair").mapInArrow(_meet(percent), _MEETING), "near-sets")
    compared = near.join(_only(texts, near), "doc").select("pair", "side", "doc", "text")
    links = compared.repartition("pair").sortWithinPartitions("pair").mapInArrow(_compare(words_per_shingle, percent), _EDGES)
    groups = connected_components(links)

    linked = classes.join(groups, F.col("head") == F.col("id"), "left").select("hi", "lo", F.coalesce("component", "head").alias("component"))
    return sets.join(linked, ["hi", "lo"], "left").select(
        F.col("doc").alias("doc_id"), "n_shingles", F.coalesce("component", "doc").alias("component_id")
    )
