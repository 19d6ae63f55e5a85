"""Exact nearest neighbours by cosine for a stated set of query vectors."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TILE = 4096
_FEWEST_BLOCKS = 24


class _Block:
    """Vectors with their int8 codes and the error each code may cause."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors.astype(np.float64)
        self.norms = np.sqrt((self.vectors**2).sum(1))
        unit = self.vectors / self.norms[:, None]
        self.steps = np.abs(unit).max(1) / 127
        codes = np.rint(unit / self.steps[:, None]).astype(np.int8)
        self.errors = np.sqrt(((unit - codes * self.steps[:, None]) ** 2).sum(1)) + 1e-6
        self.codes = codes


def _nearest(queries: _Block, tile: _Block, k: int) -> Iterator[tuple[int, float, int]]:
    """For each query, the ``k`` nearest of a tile: query row, -cosine, id.

    Products of int8 codes are whole numbers that float32 adds up exactly.  A
    pair survives if its largest possible cosine reaches the k-th best sure one.
    """
    product = queries.codes.astype(np.float32) @ tile.codes.astype(np.float32).T
    about = product * queries.steps[:, None] * tile.steps
    slack = queries.errors[:, None] + (1 + queries.errors[:, None]) * tile.errors
    own = queries.ids[:, None] == tile.ids
    low = np.where(own, -np.inf, about - slack)
    bar = np.partition(low, -k, axis=1)[:, -k] if low.shape[1] > k else np.full(len(low), -np.inf)
    q, c = np.nonzero((about + slack >= bar[:, None]) & ~own)
    for at in range(0, len(q), 1 << 16):
        i, j = q[at : at + (1 << 16)], c[at : at + (1 << 16)]
        exact = (queries.vectors[i] * tile.vectors[j]).sum(1) / (queries.norms[i] * tile.norms[j])
        yield from zip(i.tolist(), (-exact).tolist(), tile.ids[j].tolist())


def _first_copies(ids: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """Rows without those that ``most`` equal vectors of smaller id precede."""
    rows = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.dtype.itemsize * vectors.shape[1])))[:, 0]
    _, group = np.unique(rows, return_inverse=True)
    order = np.lexsort((ids, group))
    sorted_ = group[order]
    place = np.arange(len(ids)) - np.searchsorted(sorted_, sorted_)
    return np.sort(order[place < most])


def _search(k: int) -> Callable:
    """Stream each block: its candidates come first, then the queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, tiles = None, [], []
        for batch in batches:
            blocks, kinds, ids = (batch.column(i).to_numpy() for i in range(3))
            vectors = batch.column(3).flatten().to_numpy().reshape(len(batch), -1)
            cuts = np.flatnonzero(np.diff(blocks) | np.diff(kinds)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(batch)]):
                if blocks[a] != block:
                    block, held, tiles = blocks[a], [], []
                if kinds[a] == 0:
                    held.append((ids[a:b], vectors[a:b]))
                    continue
                if held:
                    all_ids, all_vectors = (np.concatenate(x) for x in zip(*held))
                    keep = _first_copies(all_ids, all_vectors, k + 1)
                    tiles = [_Block(all_ids[keep[i : i + _TILE]], all_vectors[keep[i : i + _TILE]]) for i in range(0, len(keep), _TILE)]
                    held = []
                for at in range(a, b, 512):
                    queries = _Block(ids[at : min(b, at + 512)], vectors[at : min(b, at + 512)])
                    heaps: list[list] = [[] for _ in queries.ids]
                    for tile in tiles:
                        for row, far, other in _nearest(queries, tile, k):
                            item = (-far, -other)
                            if len(heaps[row]) < k:
                                heapq.heappush(heaps[row], item)
                            elif item > heaps[row][0]:
                                heapq.heapreplace(heaps[row], item)
                    found = [(int(q), -other, near) for q, heap in zip(queries.ids, heaps) for near, other in heap]
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], ["query_id", "vec_id", "score"])

    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, block_rows: int = 65_536, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of every query vector, by cosine.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to
    the smaller ``vec_id``.  A query with fewer candidates gets them all.
    Vectors that are null, empty, zero or hold a null or non-finite component
    take no part.  All others must have one length.  Other columns are ignored;
    an empty table gives an empty table.

    Vectors are dealt into blocks of about ``block_rows`` by a hash of their id,
    and each block meets all queries as int8 matrix products with error bounds;
    only pairs that may be among the nearest are computed in double precision.
    Each block sends at most ``k`` rows per query to the final merge.
    """
    usable = (
        F.col(embedding).isNotNull()
        & F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(embedding, lambda x: x != 0)
    )
    rows = vectors.where(F.coalesce(usable, F.lit(False)))
    blocks = max(_FEWEST_BLOCKS, -(-vectors.count() // block_rows))
    columns = [F.col(vec_id).cast("long").alias("id"), F.col(embedding).alias("vector")]
    candidates = rows.select(F.pmod(F.xxhash64(vec_id), F.lit(blocks)).cast("int").alias("block"), F.lit(0).alias("kind"), *columns)
    queries = rows.where(is_query).select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(1).alias("kind"), *columns)
    dealt = candidates.unionByName(queries).repartition("block").sortWithinPartitions("block", "kind", "id")
    found = dealt.mapInArrow(_search(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
