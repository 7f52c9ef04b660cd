"""Test-bench jobs without a SQL statement, checked against NumPy on the same rows."""

import numpy as np
import pandas as pd

from quarry.plans import trials


def _frame(spark, data_dir):
    return trials.trials(spark, data_dir).toPandas()


def test_truncated_svd_matches_numpy(spark, small_dir):
    got = trials.truncated_svd(spark, small_dir).toPandas().set_index("id").sort_index()
    raw = _frame(spark, small_dir).set_index("id").sort_index()
    x = raw[[c for c in raw.columns if c.startswith("b")]].astype(float).fillna(0.0).to_numpy()
    vals, vecs = np.linalg.eigh(x.T @ x)
    vecs = vecs[:, np.argsort(vals)[::-1][:2]]
    for i in range(2):
        if vecs[np.argmax(np.abs(vecs[:, i])), i] < 0:
            vecs[:, i] = -vecs[:, i]
    want = x @ vecs
    np.testing.assert_allclose(got[["tsvd_1", "tsvd_2"]].to_numpy(), want, rtol=1e-7, atol=1e-7)


def test_perturbed_encoding_stays_in_band(spark, mid_dir):
    base = trials.shrunken_target_encode(spark, mid_dir).select("id", "c0_Tencode").toPandas()
    noisy = trials.perturbed_target_encode(spark, mid_dir).toPandas()
    y = trials.trials(spark, mid_dir).select("id", "y").toPandas()
    m = base.merge(noisy, on="id", suffixes=("_e", "_n")).merge(y, on="id")
    ratio = m["c0_Tencode_n"] / m["c0_Tencode_e"]
    measured = m["y"].notna()
    assert ratio[measured].between(0.95 - 1e-12, 1.05 + 1e-12).all()
    assert (ratio[~measured] == 1.0).all()
    again = trials.perturbed_target_encode(spark, mid_dir).toPandas()
    pd.testing.assert_frame_equal(noisy.sort_values("id").reset_index(drop=True),
                                  again.sort_values("id").reset_index(drop=True))


def test_random_projection_is_a_linear_map(spark, small_dir):
    got = trials.random_projection(spark, small_dir, k=3, seed=1).toPandas().set_index("id").sort_index()
    raw = _frame(spark, small_dir).set_index("id").sort_index()
    x = raw[[c for c in raw.columns if c.startswith("b")]].astype(float).fillna(0.0).to_numpy()
    z = got[["rp_1", "rp_2", "rp_3"]].to_numpy()
    m, *_ = np.linalg.lstsq(x, z, rcond=None)
    np.testing.assert_allclose(x @ m, z, atol=1e-6)
