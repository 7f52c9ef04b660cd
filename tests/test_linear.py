"""Solvers and criteria against their own definitions."""

import numpy as np
import pytest
from quarry.plans import homes


def test_forward_selection_starts_with_the_strongest_input(spark, mid_dir):
    steps = homes.forward_select(spark, mid_dir).orderBy("step").toPandas()
    rows = homes.distinct_homes(spark, mid_dir).where("id % 10 >= 3").toPandas()
    names = homes._inputs(homes.distinct_homes(spark, mid_dir))
    rows = rows.dropna(subset=[*names, "sale_price"])
    strength = {c: abs(np.corrcoef(rows[c].astype(float), np.log(rows["sale_price"]))[0, 1]) for c in names if rows[c].nunique() > 1}
    assert steps["added"][1] == max(strength, key=strength.get)
