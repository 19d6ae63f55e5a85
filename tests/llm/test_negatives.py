"""Hard negatives against a full comparison of all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.llm import negatives


def _brute(rows, anchors, percent=80, k=5):
    usable = [
        (i, label, [math.floor(256 * x) for x in v])
        for i, v, label in rows
        if label is not None and v and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = set()
    for a, label, v in usable:
        if not anchors(a):
            continue
        scored = sorted((-sum(map(lambda x, y: x * y, v, w)), i, other) for i, other, w in usable if i != a)
        for score, p, _ in [s for s in scored if s[2] == label][:k]:
            near = [(i, -s) for s, i, other in scored if other != label and percent * -score <= 100 * -s <= 100 * -score][:k]
            out |= {(a, p, rank, i, -score, s) for rank, (i, s) in enumerate(near, start=1)}
    return out


@pytest.fixture(scope="module")
def rows():
    r = np.random.default_rng(5)
    centres = r.normal(0, 0.1, (6, 12))
    vectors = [(centres[i % 6] + r.normal(0, 0.04, 12)).astype(np.float32).tolist() for i in range(900)]
    out = [(i, v, f"{i * 7 % 5}") for i, v in enumerate(vectors)]
    out += [(1000 + i, vectors[10], "1" if i % 2 else "2") for i in range(60)]  # many copies, so many ties
    odd = [(None, "1"), (vectors[1], None), ([], "1"), ([*vectors[1][:11], None], "1"), ([*vectors[1][:11], math.nan], "1"), ([*vectors[1][:11], math.inf], "1"), ([0.0] * 12, "1"), (vectors[1], "alone")]
    return out + [(2000 + 10 * i, *row) for i, row in enumerate(odd)]


@pytest.fixture(scope="module")
def table(spark, rows):
    schema = "vec_id long, embedding array<float>, label string, block string, id string, v int"
    return spark.createDataFrame([(*row, "x", "y", 1) for row in rows], schema)


@pytest.mark.parametrize("block_rows", [40, 8192])
def test_negatives_equal_a_full_comparison(table, rows, block_rows):
    found = negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, block_rows=block_rows)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got))
    assert set(got) == _brute(rows, lambda i: i % 10 == 0)


def test_empty_table(table):
    assert negatives.mine_hard_negatives(table.limit(0), F.lit(True)).collect() == []


def test_curve_visits_every_cell_and_only_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    places = negatives.hilbert_places(cells, 3)
    path = cells[np.argsort(places)]
    assert sorted(places) == list(range(512))
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_bounds_leave_out_blocks_but_no_score():
    r = np.random.default_rng(2)
    blocks = [r.integers(-50, 50, 8) + r.integers(-5, 5, (30, 8)) for _ in range(20)]
    zones = negatives._Zones([_zone(i, b) for i, b in enumerate(blocks)])
    anchors = r.integers(-50, 50, (40, 8)).astype(float)
    least, most = zones.bounds(anchors)
    for i, b in enumerate(blocks):
        scores = anchors @ b.T
        assert (least[:, i] <= scores.min(1)).all() and (scores.max(1) <= most[:, i]).all()
    assert (most < np.max([(anchors @ b.T).max(1) for b in blocks], axis=0)[:, None]).mean() > 0.5


def _zone(number, block):
    from pyspark.sql import Row

    return Row(block=number, first="a", last="b", n=len(block), low=block.min(0).tolist(), high=block.max(0).tolist())
