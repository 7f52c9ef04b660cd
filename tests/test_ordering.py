"""Positions, running sums, quantiles and slices against plain Python, with a third of the rows on one value."""

import random

import numpy as np
import pytest

from quarry.operators.ordering import exact_quantiles, running_totals
from quarry.operators.wrangle import slice_rows

ORDER = [("x", False), ("id", True)]


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(3)
    values = [5.0 if i % 3 == 0 else None if i % 50 == 1 else float(rnd.randrange(900)) for i in range(3000)]
    return [(i, None if i % 7 == 0 else "ab"[i % 5 == 0], x, i % 11) for i, x in enumerate(values)]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, "id long, g string, x double, n long").repartition(5).cache()


def in_order(rows):
    return sorted(rows, key=lambda r: (r[2] is None, -(r[2] or 0), r[0]))


@pytest.mark.parametrize("groups", [[], ["g"]])
def test_running_totals(table, rows, groups):
    expected, seen = {}, {}
    for i, g, _, n in in_order(rows):
        position, total = seen.get(g if groups else 0, (-1, 0))
        seen[g if groups else 0] = expected[i] = (position + 1, total + n)
    got = running_totals(table, ORDER, sums=["n"], groups=groups, n_ranges=7).collect()
    assert {r["id"]: (r["position"], r["cum_n"]) for r in got} == expected


def test_slices(table, rows):
    got = slice_rows(table, 1000, 1010, ORDER).collect()
    assert sorted((r["position"], r["id"]) for r in got) == [(1000 + i, r[0]) for i, r in enumerate(in_order(rows)[1000:1010])]


@pytest.mark.parametrize("groups", [[], ["g"]])
def test_quantiles(table, rows, groups):
    got = exact_quantiles(table, ["x"], [0.0, 0.01, 0.5, 0.99, 1.0], groups).collect()
    assert len(got) == 5 * (3 if groups else 1)
    for r in got:
        values = [x for _, g, x, _ in rows if x is not None and (not groups or g == r["g"])]
        assert r["n"] == len(values)
        assert r["value"] == pytest.approx(np.quantile(values, r["p"]))
    assert exact_quantiles(table.limit(0), ["x"], [0.5], groups).count() == 0
