"""Jobs that read their input many times compute it once, and reports hold one column at a time."""

import numpy as np
import pandas as pd
import pytest

from quarry.operators import decompose, profile


def counted(spark, frame: pd.DataFrame):
    """The rows, and a count of how often one of them was computed."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for b in batches:
            seen.add(len(b))
            yield b

    rows = spark.createDataFrame(frame)
    return rows.mapInPandas(count, rows.schema), seen


def test_independent_components_compute_their_input_once(spark):
    rng = np.random.default_rng(1)
    df, seen = counted(spark, pd.DataFrame(rng.uniform(size=(400, 3)) @ rng.normal(size=(3, 3)), columns=["a", "b", "c"]))
    matrix, shift = decompose.fast_ica(df, ["a", "b", "c"], 2)
    assert seen.value == 400
    x = df.toPandas().to_numpy()
    np.testing.assert_allclose(shift, x.mean(axis=0))
    np.testing.assert_allclose(np.cov((x - shift) @ matrix, rowvar=False, ddof=0), np.eye(2), atol=1e-6)


def test_missing_values_come_from_a_low_rank_model(spark):
    rng = np.random.default_rng(2)
    whole = rng.normal(size=(600, 1)) @ np.array([[1.0, -2.0, 3.0, 0.5]]) + 5
    holes = np.where(rng.random(whole.shape) < 0.2, np.nan, whole)
    holes[0] = np.nan
    names = list("abcd")
    df, seen = counted(spark, pd.DataFrame(holes, columns=names).assign(key=range(600)))
    got = decompose.low_rank_fill(df, names, "key", rank=1, penalty=1e-3).toPandas().sort_values("key")[names].to_numpy()
    assert seen.value == 600
    present = ~np.isnan(holes)
    np.testing.assert_array_equal(got[present], holes[present])
    np.testing.assert_allclose(got[0], np.nanmean(holes, axis=0))
    known = present.any(axis=1)
    assert np.abs(got - whole)[known].max() < 0.1 * whole.std()


@pytest.mark.parametrize("report", [profile.schema_report, profile.column_profile])
def test_columns_are_counted_one_by_one(spark, capsys, report):
    df = spark.createDataFrame([(1, "NA", None), (2, "x", 0.5), (2, None, 0.5)], "id int, `a.b` string, c double")
    got = report(df)
    got.explain()
    assert "Expand" not in capsys.readouterr().out
    counts = ["column", "n_rows", "n_missing", "n_levels"] if "n_levels" in got.columns else ["column", "n_rows", "n_null", "n_distinct"]
    assert sorted(map(tuple, got.select(counts).collect())) == [("a.b", 3, 1, 2), ("c", 3, 1, 1), ("id", 3, 0, 2)]
