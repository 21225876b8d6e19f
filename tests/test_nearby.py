"""Nearest points on the map against a comparison of all pairs."""

import numpy as np
import pytest

from appmotif.operators import nearby


def _all_pairs(points, k):
    out = {}
    for a, ax, ay in points:
        near = sorted((float(np.sqrt((ax - bx) * (ax - bx) + (ay - by) * (ay - by))), b) for b, bx, by in points if b != a)
        out |= {(a, rank): (b, d) for rank, (d, b) in enumerate(near[:k], 1)}
    return out


def _maps():
    rng = np.random.default_rng(5)
    crowd = np.concatenate([rng.normal(0, 0.01, (300, 2)), rng.normal(5, 3, (150, 2)), [[900.0, -900.0]]])
    lattice = np.array([[x, y] for x in range(15) for y in range(15)], float)
    pile = np.concatenate([np.zeros((150, 2)), np.full((30, 2), 2.0), rng.random((100, 2))])
    return {"crowd and far point": crowd, "ties": lattice, "many on one spot": pile, "few": lattice[:4], "one": lattice[:1]}


@pytest.mark.parametrize("name", list(_maps()))
def test_nearest_points(spark, name):
    xy = _maps()[name]
    order = np.random.default_rng(1).permutation(len(xy))
    points = [(f"a{i}", float(x), float(y)) for i, (x, y) in zip(order, xy)]
    odd = [(None, 1.0, 1.0), ("n1", None, 1.0), ("n2", 1.0, float("nan"))]
    got = nearby.nearest_points(spark.createDataFrame(points + odd, "id string, x double, y double"), 10, tile=20)
    assert {(r.id, r["rank"]): (r.neighbor_id, r.distance) for r in got.collect()} == _all_pairs(points, 10)


def test_no_points(spark):
    assert nearby.nearest_points(spark.createDataFrame([], "id string, x double, y double"), 10).count() == 0


@pytest.mark.parametrize("n", [1000, 4000])
def test_places_visit_few_tiles(spark, n):
    xy = np.random.default_rng(2).random((n, 2))
    rows = [(f"a{i}", float(x), float(y), True) for i, (x, y) in enumerate(xy)]
    tiled = nearby._tiled(spark.createDataFrame(rows, "id string, x double, y double, searched boolean"), 50).toPandas()
    boxes = tiled.groupby("tile").agg(x0=("x", "min"), y0=("y", "min"), x1=("x", "max"), y1=("y", "max")).reset_index()
    assert tiled.groupby("tile").size().max() <= 100
    visits = sum(len(nearby._visits(boxes, 10)(part)) for _, part in tiled.groupby("tile"))
    assert visits < 5 * n
