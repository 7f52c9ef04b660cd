"""Keyed pseudo-random numbers.

A draw depends only on (seed, purpose, key[, draw number]), never on
partitioning, task order or reruns, so splits and samples are reproducible
and adding rows elsewhere never moves an existing row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPAN = float(1 << 53)


def keyed_uniform(key: Column | str, seed: int, purpose: str, *more: Column | str) -> Column:
    """Uniform draw in [0, 1) from a 64-bit hash of the seed, purpose and key columns."""
    key = F.col(key) if isinstance(key, str) else key
    extra = [F.col(c) if isinstance(c, str) else c for c in more]
    h = F.xxhash64(F.lit(f"{seed}:{purpose}"), key, *extra)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / _SPAN


def keyed_split(key: Column | str, seed: int, ratios: dict[str, float], purpose: str = "split") -> Column:
    """Assign a split name by comparing a keyed uniform draw with cumulative ratios."""
    u = keyed_uniform(key, seed, purpose)
    total = sum(ratios.values())
    names = list(ratios)
    expr = F.lit(names[-1])
    edge = 0.0
    branches = []
    for name in names[:-1]:
        edge += ratios[name] / total
        branches.append((edge, name))
    for edge, name in reversed(branches):
        expr = F.when(u < F.lit(edge), F.lit(name)).otherwise(expr)
    return expr
