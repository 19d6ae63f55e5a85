"""Ranked lexical search: the best documents for every query text.

Scores are whole numbers: a term adds its weight times a saturated count that
shrinks with the document's length.  Every task ranks its own documents from
impact lists and sends on only its best ones.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.session import stage

#: Letters, digits and every byte of a non-ASCII character stand for
#: themselves, A-Z for a-z, and all other bytes separate terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_COUNTED = "doc_id long, n long, terms array<int>, counts array<int>"


def text_terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order; a null text has none."""
    return (text or b"").translate(_TERM_BYTES).split()


def _count_terms(numbers: dict[bytes, int]) -> Callable:
    """For every document with a term: its length and the counts of the numbered terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ends, terms, counts = [], [0], [], []
            for k, text in enumerate(batch.column(1)):
                words = text_terms(text.as_py())
                if words:
                    found = Counter(filter(numbers.__contains__, words))
                    terms += map(numbers.__getitem__, found)
                    counts += found.values()
                    rows.append((k, len(words)))
                    ends.append(len(terms))
            ids = batch.column(0).take(pa.array([k for k, _ in rows], pa.int64()))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([ids, pa.array([n for _, n in rows], pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    return run


class _ImpactList:
    """The documents that hold one term, by number and by falling impact."""

    def __init__(self, docs: np.ndarray, impacts: np.ndarray):
        self.docs, self.impacts = docs, impacts
        self.falling = np.argsort(-impacts, kind="stable")
        self.positions = np.empty(len(docs), np.int64)
        self.positions[self.falling] = np.arange(len(docs))


class _Reading:
    """How much of one impact list a query has seen."""

    def __init__(self, source: _ImpactList):
        self.list = source
        self.seen = np.zeros(len(source.docs) + 1, bool)  # the last entry is never seen
        self.best = 0  # so many positions from the top are seen without a gap

    def next_docs(self, depth: int, more: int) -> np.ndarray:
        return self.list.docs[self.list.falling[depth : depth + more]]

    def look_up(self, docs: np.ndarray) -> np.ndarray:
        """Direct access: the impact of each document, and its position is seen."""
        at = np.searchsorted(self.list.docs, docs)
        at[at == len(self.list.docs)] = 0
        held = self.list.docs[at] == docs
        self.seen[self.list.positions[at[held]]] = True
        return np.where(held, self.list.impacts[at], 0)

    def most_unseen(self) -> int:
        """No document not yet seen can have a greater impact than this."""
        self.best += int(np.argmin(self.seen[self.best :]))
        if self.best == len(self.list.docs):
            return 0
        return int(self.list.impacts[self.list.falling[max(self.best - 1, 0)]])


def _better(k: int, found: np.ndarray, more: np.ndarray) -> np.ndarray:
    """The first ``k`` of two lists of (score, id), equal scores by smaller id."""
    both = np.concatenate([found, more])
    return both[np.lexsort((both[:, 1], -both[:, 0]))[:k]]


def best_positions(lists: list[_ImpactList], ids: np.ndarray, k: int, found: np.ndarray, more: int = 32) -> np.ndarray:
    """Add the best documents of some impact lists to those ``found`` before.

    All lists are read from the top in step, ``more`` positions at first.  Every document met is looked up in
    all lists, so positions further down become seen as well.  No other document
    can score more than the impacts at the last positions that are seen without
    a gap; the search ends when that sum lies strictly below the k-th score, so
    equal scores are all found.
    """
    readings = [_Reading(x) for x in lists]
    known = np.zeros(len(ids), bool)
    depth = 0
    while readings:
        docs = np.unique(np.concatenate([r.next_docs(depth, more) for r in readings]))
        docs = docs[~known[docs]]
        known[docs] = True
        scores = np.sum([r.look_up(docs) for r in readings], axis=0)
        rows = np.stack([scores, ids[docs]], axis=1)[scores > 0]
        found = _better(k, found, rows)
        most = sum(r.most_unseen() for r in readings)
        if most == 0 or (len(found) == k and most < found[-1, 0]):
            break
        depth, more = depth + more, 2 * more
    return found


def _rank(queries: list[tuple[int | None, list[int]]], weights: np.ndarray, n_docs: int, n_terms: int, k: int, block_postings: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros((0, 2), np.int64) for _ in queries]

        def search(block: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(block).combine_chunks()
            ids, lengths = table["doc_id"].to_numpy(), table["n"].to_numpy()
            terms, counts = (table[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            docs = np.repeat(np.arange(len(ids)), table["terms"].combine_chunks().value_lengths().to_numpy())
            damping = 10 + 90 * lengths * n_docs // n_terms
            impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * damping[docs]))
            order = np.argsort(terms, kind="stable")
            cuts = np.searchsorted(terms[order], np.arange(len(weights) + 1))
            lists: dict[int, _ImpactList] = {}
            for q, (_, wanted) in enumerate(queries):
                for t in wanted:
                    if t not in lists and cuts[t] < cuts[t + 1]:
                        rows = order[cuts[t] : cuts[t + 1]]
                        lists[t] = _ImpactList(docs[rows], impacts[rows])
                best[q] = best_positions([lists[t] for t in wanted if t in lists], ids, k, best[q])

        block, held = [], 0
        for batch in batches:
            if len(batch):
                block.append(batch)
                held += len(batch.column(2).flatten())
            if held >= block_postings:
                search(block)
                block, held = [], 0
        if block:
            search(block)
        for q, rows in enumerate(best):
            if len(rows):
                owner = pa.array([q] * len(rows), pa.int32())
                yield pa.RecordBatch.from_arrays([owner, pa.array([queries[q][0]] * len(rows), pa.int64()), pa.array(rows[:, 1]), pa.array(rows[:, 0])], ["query", "item_id", "doc_id", "score"])

    return run


def _query_groups(queries: DataFrame, item_id: str, text: str, most_chars: int) -> Iterator[list[tuple[int | None, list[bytes]]]]:
    """Queries with their distinct terms, in groups of bounded text."""
    group, chars = [], 0
    rows = queries.select(F.col(item_id).cast("long"), F.col(text).cast("binary")).distinct()
    for item, content in rows.toLocalIterator():
        group.append((item, sorted(set(text_terms(content)))))
        chars += len(content or b"")
        if chars >= most_chars:
            yield group
            group, chars = [], 0
    yield group


def _search_group(docs: DataFrame, queries: list[tuple[int | None, list[bytes]]], k: int, block_postings: int) -> DataFrame:
    numbers = {term: i for i, term in enumerate(sorted({t for _, terms in queries for t in terms}))}
    counted = stage(docs.mapInArrow(_count_terms(numbers), _COUNTED), "term-counts")
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = counted.select(F.explode("terms").alias("term")).groupBy("term").count()
    weights = np.zeros(len(numbers), np.int64)
    for term, df in holders.collect():  # at most one row for every term of the queries
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    numbered = [(item, [numbers[t] for t in terms if weights[numbers[t]] > 0]) for item, terms in queries]
    found = counted.where("doc_id is not null").mapInArrow(_rank(numbered, weights, n_docs, n_terms, k, block_postings), "query int, item_id long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", query_text: str = "text", query_chars: int = 4_000_000, block_postings: int = 2_000_000) -> DataFrame:
    """The ``k`` best documents of every query: ``item_id, rank, doc_id, score``.

    Terms are runs of letters and digits; every non-ASCII character counts as a
    letter, and only A-Z are lower-cased.  A document's score sums, over the
    query's distinct terms, the term's weight (rare terms weigh more) times its
    damped count.  Only scores above 0 are returned, equal ones by ascending
    ``doc_id``; a query with fewer documents gets them all.

    Null and empty texts hold no terms.  Repeated documents are ranked each on
    their own, repeated queries are answered once.  Documents without an id
    count in the statistics but are not returned.  Other columns are ignored; an
    empty table gives an empty table.

    The documents' counts of the queries' terms are written once.  Each task then
    builds impact lists over blocks of its documents, of about ``block_postings``
    counts each, and searches them by best positions, keeping ``k`` documents a
    query.  Queries are sent to the tasks
    in groups of about ``query_chars`` bytes, so their number is not limited.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    groups = [_search_group(rows, group, k, block_postings) for group in _query_groups(queries, item_id, query_text, query_chars)]
    found = groups[0]
    for more in groups[1:]:
        found = found.unionByName(more)
    return found
