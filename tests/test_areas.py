"""Turbulence areas against a plain search of all pairs, on observations made up for the tests."""

import random

import pytest

from skyhazard.operators import areas

SCHEMA = "first_seq long, latitude double, longitude double, time long, turbulence_intensity string"


def areas_of(rows):
    """Rows to areas by comparing all pairs."""
    root = {r[0]: r[0] for r in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in rows:
        for b in rows:
            near = all(round(abs(a[k] - b[k]), 6) < 1 for k in (1, 2)) and abs(a[3] - b[3]) <= 3600
            if near and find(a[0]) != find(b[0]):
                one, other = sorted((find(a[0]), find(b[0])))
                root[other] = one
    found = {}
    for r in rows:
        found.setdefault(find(r[0]), []).append(r)
    return {k: (min(r[3] for r in v), max(r[3] for r in v), len(v), min(r[1] for r in v), max(r[1] for r in v),
                min(r[2] for r in v), max(r[2] for r in v), sorted({r[4] for r in v if r[4]})) for k, v in found.items()}


def got(spark, rows):
    return {r[0]: tuple(r[1:]) for r in areas.turbulence_areas(spark.createDataFrame(rows, SCHEMA)).collect()}


@pytest.mark.parametrize("n, size, hours", [(500, 12, 12), (350, 6, 40), (150, 3, 60)])
def test_areas_equal_brute_force(spark, n, size, hours):
    rng = random.Random(n)
    rows = [(k, 40 + round(rng.uniform(0, size), 2), -90 + round(rng.uniform(0, size), 2),
             rng.randrange(hours * 60) * 60, rng.choice(["MOD", "SEV", None])) for k in range(n)]
    want = areas_of(rows)
    assert len(want) > 5 and got(spark, rows) == want


def test_busy_cells_connected_by_single_places(spark):
    """Cells full of observations of which only some reach the other cell, or none do."""
    rng = random.Random(1)
    rows = []
    for centre in range(0, 60, 3):
        for dy, dx in ((0, 0), (1.1, 0.7), (0.9, -1.3)):
            rows += [(len(rows) + k, centre + dy + round(rng.uniform(0, 0.3), 3), 20 + dx + round(rng.uniform(0, 0.4), 3),
                      rng.choice([0, 1500, 3700, 5100]), "MOD") for k in range(4)]
    assert got(spark, rows) == areas_of(rows)


def test_limits_of_overlap(spark):
    rows = [(1, 40.1, 10.0, 0, None), (2, 41.1, 10.0, 0, None),           # a whole degree apart
            (3, 40.1, 30.0, 0, "MOD"), (4, 41.099999, 30.0, 3600, "SEV"),  # just within both limits
            (5, 40.1, 50.0, 0, None), (6, 40.1, 50.0, 3601, None),        # a second too late
            (7, 1e300, 5.0, 0, None), (8, 2e300, 5.0, 0, None), (9, 1e300, 5.0, 3000, None)]
    found = got(spark, rows)
    assert found == areas_of(rows) and sorted(found) == [1, 2, 3, 5, 6, 7, 8]
    assert found[3][-1] == ["MOD", "SEV"]


def test_no_observations_give_no_areas(spark):
    assert got(spark, []) == {}
