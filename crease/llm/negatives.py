"""Hard negatives: close vectors of another label for every anchor and positive.

Vectors are rounded to whole numbers, so every score is exact.  They are stored
in blocks of neighbours along a Hilbert curve; the smallest and largest value of
each dimension bound every score a block can hold, and an anchor reads only the
blocks whose bounds reach its ranges of scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.session import fresh_dir, stage

_CURVE_DIMENSIONS, _CURVE_BITS = 8, 7
_ZONES_AT_ONCE_BYTES = 64 << 20
_POSITIVE = "anchor_id long, positive_id long, positive_score long"
_NEGATIVE = _POSITIVE + ", negative_id long, negative_score long"


def hilbert_places(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each point along a Hilbert curve through a grid of ``2 ** bits``
    cells a side.  ``points`` are cell numbers, one row a point; dimensions times
    bits must stay below 64."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    level = 1 << (bits - 1)
    while level > 1:  # undo the turns of the curve, coarse cells first
        low = level - 1
        for i in range(n):
            upper = (x[i] & level) != 0
            swapped = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(upper, x[0] ^ low, x[0] ^ swapped)
            x[i] ^= swapped
        level >>= 1
    for i in range(1, n):  # reflected binary code to plain numbers
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    level = 1 << (bits - 1)
    while level > 1:
        turn = np.where(x[n - 1] & level, turn ^ (level - 1), turn)
        level >>= 1
    x ^= turn
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            place = place << 1 | (x[i] >> bit & 1)
    return place


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as one matrix, exact in double precision."""
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def _place(low: list[int], high: list[int], dimensions: list[int]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lows, highs = np.array(low)[dimensions], np.array(high)[dimensions]
        for batch in batches:
            if len(batch):
                values = _matrix(batch.column(2))[:, dimensions]
                cells = (values - lows) * (2**_CURVE_BITS - 1) // np.maximum(highs - lows, 1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_places(cells, _CURVE_BITS))], [*batch.schema.names, "place"])

    return run


def _whole_vectors(vectors: DataFrame, is_anchor: Column, scale: int, vec_id: str, embedding: str, label: str) -> DataFrame:
    """``id, label, v, anchor`` with components ``floor(scale * x)``; rows with a
    null label or vector or a null or non-finite component are left out."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(label).isNotNull() & F.col(embedding).isNotNull() & (F.size(embedding) > 0) & F.coalesce(finite, F.lit(False))
    values = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return vectors.where(usable).select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("string").alias("label"), values.alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))


def _along_curve(rows: DataFrame, block_rows: int) -> tuple[DataFrame, DataFrame]:
    """The stored blocks and, for each, its labels' and dimensions' extremes."""
    spark = rows.sparkSession
    size = rows.select(F.max(F.size("v"))).first()[0]
    ends = [f(F.get("v", F.lit(i))) for f in (F.min, F.max, F.stddev_pop) for i in range(size)]
    spread = rows.agg(F.count("*"), *ends).first()
    low, high, spread, count = spread[1 : size + 1], spread[size + 1 : 2 * size + 1], spread[2 * size + 1 :], spread[0]
    widest = sorted(range(size), key=lambda i: (-spread[i], i))[:_CURVE_DIMENSIONS]
    placed = rows.drop("anchor").mapInArrow(_place(list(low), list(high), widest), "id long, label string, v array<int>, place long")
    ordered = placed.repartitionByRange(max(1, -(-count // block_rows)), "label", "place", "id")
    folder = fresh_dir(spark, "curve")
    ordered.withColumn("block", F.spark_partition_id()).write.partitionBy("block").parquet(folder)
    blocks = spark.read.schema("id long, label string, v array<int>, place long, block int").parquet(folder)
    extremes = [F.array(*[f(F.get("v", F.lit(i))) for i in range(size)]).alias(name) for f, name in ((F.min, "low"), (F.max, "high"))]
    zones = blocks.groupBy("block").agg(F.min("label").alias("first"), F.max("label").alias("last"), F.count("*").alias("n"), *extremes)
    return blocks, stage(zones, "zones")


class _Zones:
    """Bounds of the scores that vectors can have with the rows of each block."""

    def __init__(self, rows: list):
        self.blocks = np.array([r.block for r in rows], np.int32)
        self.first, self.last = (np.array([r[c] for r in rows], object) for c in ("first", "last"))
        self.n = np.array([r.n for r in rows])
        self.low, self.high = (np.array([r[c] for r in rows], np.float64) for c in ("low", "high"))

    def bounds(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible product, by vector and block."""
        up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T


def _zone_groups(zones: DataFrame) -> Iterator[_Zones]:
    """The zone map in parts of bounded size, so that it may grow with the table."""
    group: list = []
    for row in zones.orderBy("block").toLocalIterator():
        group.append(row)
        if len(group) * 16 * len(row.low) >= _ZONES_AT_ONCE_BYTES:
            yield _Zones(group)
            group = []
    if group:
        yield _Zones(group)


def _choose(anchors: DataFrame, zones: DataFrame, wanted: Callable[[_Zones, pa.RecordBatch, np.ndarray], np.ndarray]) -> DataFrame:
    """Every anchor with each block that ``wanted`` marks for it."""

    def chooser(part: _Zones) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), 1024):
                    some = batch.slice(at, 1024)
                    rows, blocks = np.nonzero(wanted(part, some, _matrix(some.column(2))))
                    for a in range(0, len(rows), 1 << 14):
                        chosen = some.take(pa.array(rows[a : a + (1 << 14)]))
                        yield pa.RecordBatch.from_arrays([*chosen.columns, pa.array(part.blocks[blocks[a : a + (1 << 14)]])], [*chosen.schema.names, "block"])

        return run

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in anchors.schema) + ", block int"
    chosen = [anchors.mapInArrow(chooser(part), schema) for part in _zone_groups(zones)]
    out = chosen[0]
    for more in chosen[1:]:
        out = out.unionByName(more)
    return stage(out, "chosen")


class _Block:
    """The rows of one block, their labels as numbers."""

    def __init__(self, batches: list[pa.RecordBatch]):
        rows = pa.Table.from_batches(batches).combine_chunks()
        self.ids, self.vectors = rows["id"].to_numpy(), _matrix(rows["v"].combine_chunks())
        labels = rows["label"].combine_chunks().dictionary_encode()
        self.labels = labels.indices.to_numpy()
        self.numbers = {name: i for i, name in enumerate(labels.dictionary.to_pylist())}

    def has_label(self, label: str) -> np.ndarray:
        return self.labels == self.numbers.get(label, -1)


def _meet(blocks: DataFrame, chosen: DataFrame, search: Callable[[_Block, pa.RecordBatch], Iterator[tuple]], schema: str) -> DataFrame:
    """Run ``search`` for the anchors that chose a block over the block's rows.

    Only chosen blocks are read.  A task holds one block; anchors stream past it.
    """
    read = [r.block for r in chosen.select("block").distinct().collect()]  # one number for thousands of rows
    own = ["id", "label", "v"]
    extra = [f for f in chosen.schema if f.name not in (*own, "block")]
    rows = blocks.where(F.col("block").isin(read)).select("block", F.lit(0).alias("kind"), *own, *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra])
    both = rows.unionByName(chosen.withColumn("kind", F.lit(1)))
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, block = None, [], None
        for batch in batches:
            numbers, kinds = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            cuts = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(kinds) != 0)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
                if a < b and numbers[a] != number:
                    number, parts, block = numbers[a], [], None
                if a < b and kinds[a] == 0:
                    parts.append(batch.slice(a, b - a))
                    continue
                for at in range(a, b, 256):
                    block = block or _Block(parts)
                    if found := list(search(block, batch.slice(at, min(b, at + 256) - at))):
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names)

    return both.repartition("block").sortWithinPartitions("block", "kind", "id").mapInArrow(run, schema)


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` greatest scores, equal ones by smaller id."""
    at = np.arange(len(scores))
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def _find_positives(k: int) -> Callable:
    def search(block: _Block, anchors: pa.RecordBatch) -> Iterator[tuple]:
        products = _matrix(anchors.column(4)) @ block.vectors.T
        for anchor, label, scores in zip(anchors.column(2).to_pylist(), anchors.column(3).to_pylist(), products):
            at = np.flatnonzero(block.has_label(label) & (block.ids != anchor))
            for i in at[_first(scores[at], block.ids[at], k)]:
                yield anchor, int(block.ids[i]), int(scores[i])

    return search


def _find_negatives(k: int, percent: int) -> Callable:
    def search(block: _Block, anchors: pa.RecordBatch) -> Iterator[tuple]:
        products = _matrix(anchors.column(4)) @ block.vectors.T
        for anchor, label, positives, scores in zip(*(anchors.column(i).to_pylist() for i in (2, 3, 5)), products):
            others = np.flatnonzero(~block.has_label(label))
            for p in positives:
                theirs = scores[others]
                at = others[(100 * theirs >= percent * p["score"]) & (theirs <= p["score"])]
                for i in at[_first(scores[at], block.ids[at], k)]:
                    yield anchor, p["id"], p["score"], int(block.ids[i]), int(scores[i])

    return search


def _same_label_possible(zones: _Zones, anchors: pa.RecordBatch) -> np.ndarray:
    labels = np.array(anchors.column(1).to_pylist(), object)[:, None]
    return ((zones.first <= labels) & (labels <= zones.last)).astype(bool)


def _most_promising(zones: _Zones, anchors: pa.RecordBatch, vectors: np.ndarray) -> np.ndarray:
    """The block of each anchor's label that may hold the highest score."""
    highest = np.where(_same_label_possible(zones, anchors), zones.bounds(vectors)[1], -np.inf)
    return (np.arange(len(zones.blocks)) == highest.argmax(1)[:, None]) & (highest > -np.inf)


def _may_hold_positives(zones: _Zones, anchors: pa.RecordBatch, vectors: np.ndarray) -> np.ndarray:
    """Blocks whose scores can reach the last of the positives found so far."""
    bar = anchors.column(3).to_numpy(zero_copy_only=False).astype(np.float64)[:, None]
    return _same_label_possible(zones, anchors) & ((zones.bounds(vectors)[1] >= bar) | np.isnan(bar))


def _may_hold_negatives(percent: int) -> Callable:
    """Blocks with another label whose bounds meet a window of negative scores."""

    def wanted(zones: _Zones, anchors: pa.RecordBatch, vectors: np.ndarray) -> np.ndarray:
        least, most = zones.bounds(vectors)
        labels = np.array(anchors.column(1).to_pylist(), object)[:, None]
        met = np.zeros(least.shape, bool)
        for row, positives in enumerate(anchors.column(3).to_pylist()):
            for p in positives:
                met[row] |= (100 * most[row] >= percent * p["score"]) & (least[row] <= p["score"])
        return met & ~((zones.first == labels) & (zones.last == labels)).astype(bool)

    return wanted


def _top(found: DataFrame, keys: list[str], kind: str, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256, block_rows: int = 8192, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """Close vectors of other labels for every anchor and each of its positives.

    Components are rounded to ``floor(scale * x)`` and a score is the product of
    two rounded vectors.  An anchor's positives are the ``positives`` other rows of
    its label with the highest scores.  For each of them, the highest-scoring
    ``negatives`` rows of other labels are returned whose score is at least
    ``percent`` % of the positive's and not above it; equal scores go by smaller
    id.  Anchors and positives without such rows are absent, fewer rows are
    returned where fewer exist.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Rows with a null label, vector or component, an empty vector
    or a non-finite component take no part.  All vectors must have one length.
    Other columns are ignored; an empty table gives an empty table.

    Each anchor first reads the block that may hold its best positive; the
    scores found there rule out most other blocks of its label.  Its windows of
    negative scores then choose the blocks of other labels by their bounds.
    """
    rows = stage(_whole_vectors(vectors, is_anchor, scale, vec_id, embedding, label), "vectors")
    out = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    if rows.isEmpty():
        return rows.sparkSession.createDataFrame([], _NEGATIVE + ", rank int").select(*out)
    blocks, zones = _along_curve(rows, block_rows)
    anchors = rows.where("anchor").drop("anchor")

    first = _meet(blocks, _choose(anchors, zones, _most_promising), _find_positives(positives), _POSITIVE)
    bars = _top(first, ["anchor_id"], "positive", positives).where(F.col("rank") == positives).select(F.col("anchor_id").alias("id"), F.col("positive_score").alias("bar"))
    barred = anchors.join(bars, "id", "left")
    pairs = _meet(blocks, _choose(barred, zones, _may_hold_positives), _find_positives(positives), _POSITIVE)
    nearest = _top(pairs, ["anchor_id"], "positive", positives).groupBy(F.col("anchor_id").alias("id"))
    listed = nearest.agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))

    windows = _choose(anchors.join(listed, "id"), zones, _may_hold_negatives(percent))
    found = _meet(blocks, windows, _find_negatives(negatives, percent), _NEGATIVE)
    return _top(found, ["anchor_id", "positive_id"], "negative", negatives).select(*out)
