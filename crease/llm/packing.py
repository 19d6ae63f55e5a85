"""Packing of tokenised documents into training sequences of fixed length."""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.tokens import token_reader

_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
_POOL_SEQUENCES = 256


def balance(lengths: np.ndarray, capacity: int, per_token: float, per_pair: float) -> list[list[tuple[int, int, int]]]:
    """Spread documents over full sequences of about equal attention cost.

    A piece of ``n`` tokens costs ``per_token * n + per_pair * n * n``.  Longer
    documents first fill whole sequences of their own; what remains is placed
    in descending order of cost, each piece in the cheapest sequence that has
    room.  A piece that fits nowhere is cut to the largest room.  Returns the
    pieces ``(document, start, length)`` of each sequence; all sequences but
    the last are full.
    """
    full, rest = [], []
    for k, n in enumerate(lengths.tolist()):
        whole = n // capacity * capacity
        full += [[(k, at, capacity)] for at in range(0, whole, capacity)]
        if n > whole:
            rest.append((n - whole, k, whole))
    rest.sort(key=lambda x: (-x[0], x[1]))
    total = sum(x[0] for x in rest)
    count = total // capacity
    room = [capacity] * count + [total - count * capacity] * (total > count * capacity)
    open_, bins = [(0.0, b) for b in range(len(room))], [[] for _ in room]
    heapq.heapify(open_)
    for n, k, start in rest:
        while n:
            tight = []
            while open_ and room[open_[0][1]] < n:
                tight.append(heapq.heappop(open_))
            if open_:
                cost, b = heapq.heappop(open_)
                take = n
            else:  # no sequence has room for all of it: fill the roomiest
                cost, b = max(tight, key=lambda x: (room[x[1]], -x[1]))
                tight.remove((cost, b))
                take = room[b]
            bins[b].append((k, start, take))
            room[b] -= take
            start, n = start + take, n - take
            if room[b]:
                tight.append((cost + per_token * take + per_pair * take * take, b))
            for x in tight:
                heapq.heappush(open_, x)
    return full + bins


def _pack(path: str, end_id: int, capacity: int, per_token: float, per_pair: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = token_reader(path)
        task = TaskContext.get().partitionId() << 32
        made, held, size = 0, [], 0  # held: (doc_id, first token of the rest, all tokens, ids of the rest)

        def packed(last: bool) -> pa.RecordBatch | None:
            nonlocal made, held, size
            bins = balance(np.array([len(x[3]) for x in held], np.int64), capacity, per_token, per_pair)
            rows, kept = [], []
            for pieces in bins:
                if not last and sum(p[2] for p in pieces) < capacity:
                    kept = [(held[k][0], held[k][1] + start, held[k][2], held[k][3][start : start + n]) for k, start, n in pieces]
                    continue
                offset = 0
                for k, start, n in pieces:
                    doc, before, tokens, ids = held[k]
                    rows.append((doc, before + start, n, ids[start : start + n].tobytes(), tokens, task + made, offset))
                    offset += n
                made += 1
            held, size = kept, sum(len(x[3]) for x in kept)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SCHEMA)], schema=_SCHEMA) if rows else None

        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), reader.encode(batch.column(1).to_pylist())):
                ids = np.append(ids, np.uint32(end_id))
                held.append((doc, 0, len(ids), ids))
                size += len(ids)
                if size >= _POOL_SEQUENCES * capacity and (out := packed(False)):
                    yield out
        reader.forget_words()
        if held and (out := packed(True)):
            yield out

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048, per_token: float = 1.0, per_pair: float = 1 / 4096, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack the token ids of all documents into sequences of ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of its document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  Every token, with the
    ``end_id`` that closes each document, lies in exactly one piece; null and
    empty texts consist of that id alone.  Only the last sequence of a task is
    not full.  Other columns of ``docs`` are ignored; an empty table gives an
    empty table.

    Documents are packed where they are read, in pools of some hundred
    sequences, so nothing is shuffled and memory does not grow with the table.
    A task that runs again reads the same rows and packs them alike.
    """
    rows = docs.select(F.col(doc_id).cast("long"), F.col(text).alias("text"))
    return rows.mapInArrow(
        _pack(tokenizer_file, end_id, capacity, per_token, per_pair),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
