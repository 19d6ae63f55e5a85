"""Near-duplicate groups and line removal against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from crease.llm.components import connected_components
from crease.llm.jaccard import drop_documents, near_duplicate_groups
from crease.llm.lines import drop_repeated_lines


def _groups(texts, size, percent):
    sets = {}
    for i, text in texts.items():
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} if len(w) >= size else ({tuple(w)} if w else set())
    least = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in links:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if all(least[a] == least[b] for a, b in links):
            break
    return {i: (len(sets[i]), least[i]) for i in sets}


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (1, 50)])
def test_groups_equal_all_pairs(docs, texts, size, percent):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, size, percent).collect()}
    assert got == _groups(texts, size, percent)


def test_many_near_copies_in_several_leaves(spark, monkeypatch):
    monkeypatch.setattr("crease.llm.jaccard._LEAF_WEIGHT", 2000)
    r = random.Random(4)
    base = [f"w{k}" for k in range(80)]
    texts = {}
    for i in range(120):
        w = list(base)
        for k in r.sample(range(80), r.randint(0, 5)):
            w[k] = f"x{r.randint(0, 40)}"
        texts[i] = " ".join(w)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(df, 3, 80).collect()}
    assert got == _groups(texts, 3, 80)


def test_empty_table_has_no_groups(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []


def test_components_of_a_long_chain(spark):
    edges = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    edges = edges.union(spark.createDataFrame([(100, 101), (101, 100), (7, 7)], "a long, b long"))
    got = {r.id: r.component for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def _lower(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))


def test_lines_equal_plain_python(docs, texts):
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[_lower(line)].add(i)
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text, r.source) for r in drop_repeated_lines(docs).collect()}
    assert len(got) == len(texts)
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(_lower(x)) < 40 or len(holders[_lower(x)]) < 5 or max(holders[_lower(x)]) == i]
        assert got[i] == (len(lines), len(lines) - len(kept), "\n".join(kept), None if i % 7 == 0 else "s")
    assert sum(x[1] for x in got.values()) > 10


def test_lines_of_very_long_texts(spark):
    lines = [f"{'Shared' if k % 3 else 'own {}'} line {k} of a very long text in many documents" for k in range(60_000)]
    df = spark.createDataFrame([(i, "\n".join(lines).replace("{}", str(i))) for i in range(5)], "doc_id long, text string")
    own = [x for x in lines if x.startswith("own")]
    for r in drop_repeated_lines(df).collect():
        assert (r.n_lines, r.n_dropped) == (60_000, 40_000 if r.doc_id < 4 else 0)
        assert r.text == "\n".join(own if r.doc_id < 4 else lines).replace("{}", str(r.doc_id))


def test_copies_within_one_document_are_not_counted_as_documents(spark):
    line = "a line that stands ten times in each of four documents"
    df = spark.createDataFrame([(i, "\n".join([line] * 10)) for i in range(4)], "doc_id long, text string")
    assert [r.n_dropped for r in drop_repeated_lines(df).collect()] == [0] * 4


def test_lines_of_an_empty_table(no_docs):
    assert drop_repeated_lines(no_docs).collect() == []


def test_dropping_documents_keeps_all_others(spark, docs, no_docs, texts):
    dropped = [i for i in texts if i % 3 == 0]
    kept = drop_documents(docs, spark.createDataFrame([(i,) for i in dropped], "doc_id long"))
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted(set(texts) - set(dropped))
    assert drop_documents(docs, no_docs).count() == len(texts)
    assert drop_documents(no_docs, docs).count() == 0
