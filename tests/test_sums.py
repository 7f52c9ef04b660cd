import numpy as np

from quarry.operators.sums import CHUNK, summed


def test_sums_of_all_tasks(spark):
    length = 2 * CHUNK + 5

    def total(batches):
        ids = [i for b in batches for i in b.column("id").to_pylist()]
        return np.sum([np.arange(length) * i for i in ids], axis=0) if ids else None

    got = summed(spark.range(0, 100, 1, 7), total)
    assert got.shape == (length,) and np.allclose(got, np.arange(length) * 4950.0)
    assert summed(spark.range(0), total) is None
