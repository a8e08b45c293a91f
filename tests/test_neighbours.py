"""Nearest neighbours against a comparison of all pairs."""

import math
import random
import re

import numpy as np
import pytest

from brewlake.operators.neighbours import _with_bound, nearest_neighbours
from brewlake.plans import catalog_jobs as jobs

DECIMAL = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def all_pairs(rows, k):
    """Per id the k nearest (distance, id), from the angle between points on the sphere."""
    placed = []
    for i, lon, lat in rows:
        if lon and lat and DECIMAL.fullmatch(lon) and DECIMAL.fullmatch(lat) and abs(float(lon)) <= 180 and abs(float(lat)) <= 90:
            placed.append((i, math.radians(float(lon)), math.radians(float(lat))))
    ids = [i for i, _, _ in placed]
    lon, lat = (np.array([p[n] for p in placed]) for n in (1, 2))
    points = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1)
    out = {}
    for n, i in enumerate(ids):
        chord = np.linalg.norm(points - points[n], axis=1)
        far = 2 * 6371 * np.arcsin(np.minimum(chord / 2, 1))
        near = np.flatnonzero(far <= np.sort(far)[min(k, len(ids) - 1)] + 1e-6)
        out[i] = sorted((round(far[m], 6), ids[m]) for m in near if m != n)[:k]
    return out


def check(found, rows, k):
    expected = all_pairs(rows, k)
    got = {}
    for r in sorted(found.collect(), key=lambda r: (r.id, r.rank)):
        got.setdefault(r.id, []).append(r)
    assert got.keys() == {i for i, near in expected.items() if near}
    for i, near in got.items():
        assert [r.rank for r in near] == list(range(1, len(expected[i]) + 1))
        assert np.allclose([r.distance_km for r in near], [d for d, _ in expected[i]], atol=1e-4)
        clear = len({round(d, 3) for d, _ in expected[i]}) == len(near)
        zero = all(d == 0 for d, _ in expected[i])
        if clear or zero:
            assert [r.neighbour_id for r in near] == [n for _, n in expected[i]]


def test_dense_sparse_and_odd_places(spark):
    """Invented positions: a crowded town, shared places, lone ones, both poles, both sides of 180 degrees, and bad texts."""
    rng = random.Random(8)
    spots = [(rng.gauss(11.5, 0.01), rng.gauss(48.1, 0.01)) for _ in range(300)] + [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(80)]
    texts = [(f"{a:.7f}", f"{b:.7f}") for a, b in spots] + [("3.5", "-7"), ("3.50", "-7.0")] * 30
    texts += [("180", "1"), ("-180", "1.0"), ("-179.9999", "1"), ("179.9999", "1.0"), ("12", "90"), ("-77", "90.0"), ("5", "-90"), ("-0", "0"), ("0", "-0.0")]
    texts += [(None, "1"), ("1", None), ("", "1"), ("1e1", "1"), (" 1", "1"), ("1\n", "1"), ("1.", "1"), ("+1", "1"), ("180.1", "1"), ("1", "-90.5"), ("NaN", "1")]
    rows = [(f"b{n:03}", a, b) for n, (a, b) in enumerate(texts)]
    df = spark.createDataFrame(rows, "id string, longitude string, latitude string")
    check(nearest_neighbours(df, 5), rows, 5)
    check(nearest_neighbours(df, 1), rows, 1)
    few = rows[:3]
    check(nearest_neighbours(spark.createDataFrame(few, df.schema), 5), few, 5)
    assert nearest_neighbours(df.limit(1)).count() == nearest_neighbours(df.limit(0)).count() == 0


def test_the_searched_distance_holds_enough_places_and_few_more(spark):
    """Invented positions, crowded in one town and thin elsewhere."""
    rng = random.Random(3)
    rows = [(n, rng.gauss(11.5, 0.01), rng.gauss(48.1, 0.01), 1) for n in range(600)] + [(n, rng.uniform(-180, 180), rng.uniform(-90, 90), 1) for n in range(600, 1200)]
    bounds = {(r.longitude, r.latitude): r.within for r in _with_bound(spark.createDataFrame(rows, "id long, longitude double, latitude double, nth int"), 5).collect()}
    points = np.radians([r[1:3] for r in rows])
    held = []
    for n, (lon, lat) in enumerate(points):
        half = np.sin((points[:, 1] - lat) / 2) ** 2 + np.cos(lat) * np.cos(points[:, 1]) * np.sin((points[:, 0] - lon) / 2) ** 2
        held.append(int((2 * 6371 * np.arcsin(np.sqrt(np.minimum(half, 1))) <= bounds[rows[n][1:3]]).sum()))
    assert len(bounds) == 1200 and min(held) >= 6 and np.median(held) < 30


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nearest_breweries(spark, data_root, scale):
    catalog = str(data_root / scale)
    rows = [tuple(r) for r in jobs.current_breweries(spark, catalog).select("id", "longitude", "latitude").collect()]
    found = jobs.nearest_breweries(spark, catalog)
    assert [f.simpleString() for f in found.schema] == ["id:string", "rank:int", "neighbour_id:string", "distance_km:double"]
    check(found, rows, 5)
