"""Gram aggregates and the decompositions built on them.

`gram` makes one pass over the rows: each task folds its rows into a d x d
partial cross-product (NumPy inside the task), the partials are summed by a
shuffle of d*d small rows, and only the d x d result reaches the driver.
Columns are shifted by their means first (one cheap aggregate) so that the
sums stay accurate on very large tables.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.sums import summed
from quarry.session import saved


@dataclass
class Gram:
    cols: list[str]
    n: int
    mean: np.ndarray          # column means over the rows used
    cross: np.ndarray         # sum over rows of (x - mean)(x - mean)'

    def cov(self, ddof: int = 1) -> np.ndarray:
        return self.cross / (self.n - ddof)


def complete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def gram(df: DataFrame, cols: list[str], center: bool = True, fill_zero: bool = False) -> Gram:
    """n, means and the (centred or raw) cross-product matrix over complete rows."""
    x = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    if fill_zero:
        x = x.na.fill(0.0)
    else:
        x = complete_rows(x, x.columns)
    d = len(cols)
    stats = x.agg(F.count(F.lit(1)).alias("n"), *[F.avg(f"c{i}").alias(f"m{i}") for i in range(d)]).first()
    n = int(stats["n"])
    if n == 0:
        return Gram(list(cols), 0, np.full(d, np.nan), np.full((d, d), np.nan))
    mean = np.array([stats[f"m{i}"] for i in range(d)], dtype=float)
    shift = mean if center else np.zeros(d)

    def partial(batches):
        acc = np.zeros((d, d))
        for pdf in batches:
            m = pdf.to_numpy(dtype=float) - shift
            acc += m.T @ m
        yield pd.DataFrame({"k": np.arange(d * d, dtype=np.int64), "v": acc.ravel()})

    parts = x.mapInPandas(partial, "k long, v double")
    rows = parts.groupBy("k").agg(F.sum("v").alias("v")).collect()
    cross = np.zeros(d * d)
    for r in rows:
        cross[r["k"]] = r["v"]
    return Gram(list(cols), n, mean, cross.reshape(d, d))


def pairwise_moments(df: DataFrame, cols: list[str]) -> dict[str, np.ndarray]:
    """Pairwise-complete sufficient statistics of every column pair in one pass.

    For columns a, b over rows where both are present: n[a, b], s[a, b] = sum of
    a, q[a, b] = sum of a^2 and p[a, b] = sum of a*b (values shifted by the column
    means for accuracy; the shift is returned as `shift`).
    """
    x = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    d = len(cols)
    st = x.agg(*[F.avg(f"c{i}").alias(f"m{i}") for i in range(d)]).first()
    shift = np.array([st[f"m{i}"] if st[f"m{i}"] is not None else 0.0 for i in range(d)])

    def partial(batches):
        acc = np.zeros((4, d, d))
        for pdf in batches:
            v = pdf.to_numpy(dtype=float) - shift
            m = ~np.isnan(v)
            v0 = np.where(m, v, 0.0)
            mf = m.astype(float)
            acc[0] += mf.T @ mf
            acc[1] += v0.T @ mf
            acc[2] += (v0 * v0).T @ mf
            acc[3] += v0.T @ v0
        yield pd.DataFrame({"k": np.arange(4 * d * d, dtype=np.int64), "v": acc.ravel()})

    rows = x.mapInPandas(partial, "k long, v double").groupBy("k").agg(F.sum("v").alias("v")).collect()
    flat = np.zeros(4 * d * d)
    for r in rows:
        flat[r["k"]] = r["v"]
    n, s, q, p = flat.reshape(4, d, d)
    return {"n": n, "s": s, "q": q, "p": p, "shift": shift}


def pairwise_pearson(mom: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(n, r) matrices from pairwise moments; r is nan where undefined."""
    n, s, q, p = mom["n"], mom["s"], mom["q"], mom["p"]
    with np.errstate(invalid="ignore", divide="ignore"):
        sa, sb = s, s.T
        cov = p - sa * sb / n
        va = q - sa * sa / n
        vb = q.T - sb * sb / n
        r = cov / np.sqrt(va * vb)
    r[(n < 2) | ~(va > 1e-12 * np.maximum(q, 1)) | ~(vb > 1e-12 * np.maximum(q.T, 1))] = np.nan
    return n, np.clip(r, -1.0, 1.0)


def principal_components(g: Gram, ddof: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and unit eigenvectors (columns) of the covariance;
    each vector's largest-magnitude element is made positive."""
    vals, vecs = np.linalg.eigh(g.cov(ddof))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for k in range(vecs.shape[1]):
        j = int(np.argmax(np.abs(vecs[:, k])))
        if vecs[j, k] < 0:
            vecs[:, k] = -vecs[:, k]
    return vals, vecs


def projection(cols: list[str], weights: np.ndarray, shift: np.ndarray | None = None) -> Column:
    """Linear combination sum_j w_j (x_j - shift_j) as a column expression."""
    expr = F.lit(0.0)
    for j, c in enumerate(cols):
        x = F.col(c).cast("double")
        if shift is not None:
            x = x - F.lit(float(shift[j]))
        expr = expr + F.lit(float(weights[j])) * x
    return expr


def pca_scores(df: DataFrame, cols: list[str], k: int, key: str, prefix: str = "pca_") -> tuple[DataFrame, np.ndarray, np.ndarray, Gram]:
    """Centred (unscaled) principal scores of complete rows: (key, prefix1..k)."""
    g = gram(df, cols)
    vals, vecs = principal_components(g)
    rows = complete_rows(df, cols)
    out = rows.select(key, *[projection(cols, vecs[:, i], g.mean).alias(f"{prefix}{i + 1}") for i in range(k)])
    return out, vals, vecs, g


def project_rows(df: DataFrame, cols: list[str], matrix: np.ndarray, key: str, prefix: str,
                 shift: np.ndarray | None = None, fill_zero: bool = True) -> DataFrame:
    """(key, prefix1..k) = (x - shift) @ matrix per row, as one NumPy product per
    Arrow batch; a wide projection stays one matrix multiply instead of a very
    long column expression."""
    d, k = matrix.shape
    sh = np.zeros(d) if shift is None else np.asarray(shift, dtype=float)
    key_type = df.schema[key].dataType.simpleString()
    x = df.select(key, *[F.col(c).cast("double").alias(c) for c in cols])

    def run(batches):
        for pdf in batches:
            v = pdf[cols].to_numpy(dtype=float)
            if fill_zero:
                v = np.nan_to_num(v, nan=0.0)
            z = (v - sh) @ matrix
            out = pd.DataFrame({key: pdf[key]})
            for i in range(k):
                out[f"{prefix}{i + 1}"] = z[:, i]
            yield out

    schema = f"`{key}` {key_type}, " + ", ".join(f"`{prefix}{i + 1}` double" for i in range(k))
    return x.mapInPandas(run, schema)


def uncentred_projection(df: DataFrame, cols: list[str], k: int, key: str, prefix: str) -> DataFrame:
    """x . v_k for the top right singular vectors of the raw matrix (nulls as 0)."""
    g = gram(df, cols, center=False, fill_zero=True)
    vals, vecs = np.linalg.eigh(g.cross)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    if k < len(vals) and np.isclose(vals[k - 1], vals[k], rtol=1e-12, atol=0):
        raise ValueError("the leading singular values tie; the projection is not unique")
    for i in range(k):
        j = int(np.argmax(np.abs(vecs[:, i])))
        if vecs[j, i] < 0:
            vecs[:, i] = -vecs[:, i]
    return project_rows(df, cols, vecs[:, :k], key, prefix)


def random_projection(df: DataFrame, cols: list[str], k: int, key: str, seed: int = 42, kind: str = "gaussian",
                      prefix: str = "rp_") -> DataFrame:
    """Multiply by a seeded random matrix: N(0, 1/k) entries, or sparse signed entries
    +-sqrt(s/k) with density 1/s, s = sqrt(d). The matrix is d x k, built on the driver."""
    d = len(cols)
    rng = np.random.default_rng(seed)
    if kind == "gaussian":
        m = rng.normal(0.0, 1.0 / np.sqrt(k), size=(d, k))
    elif kind == "sparse":
        s = np.sqrt(d)
        u = rng.random((d, k))
        m = np.where(u < 1 / (2 * s), 1.0, np.where(u < 1 / s, -1.0, 0.0)) * np.sqrt(s / k)
    else:
        raise ValueError(kind)
    return project_rows(df, cols, m, key, prefix)


def fast_ica(df: DataFrame, cols: list[str], k: int, seed: int = 0, max_iter: int = 100,
             tol: float = 1e-6) -> tuple[np.ndarray, np.ndarray]:
    """Symmetric FastICA (tanh contrast) on mean-filled rows.

    Whitening comes from the covariance Gram; each fixed-point iteration is one
    pass in which every task sums Z'g(ZW') and g'(ZW') over its rows, so only
    d x k statistics reach the driver. The inputs are computed and written once,
    and every pass reads them from there. Returns (matrix, shift), shift being the
    column means, such that the component scores are (x - shift) @ matrix.
    """
    df = saved(df.select(*cols), "component-inputs")
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    fill = {c: float(means[c]) if means[c] is not None else 0.0 for c in cols}
    filled = df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(fill[c])).alias(c) for c in cols])
    g = gram(filled, cols)
    vals, vecs = np.linalg.eigh(g.cov(ddof=0))
    order = np.argsort(vals)[::-1][:k]
    white = vecs[:, order] / np.sqrt(np.maximum(vals[order], 1e-12))      # d x k
    rng = np.random.default_rng(seed)
    w = rng.normal(size=(k, k))

    def decorrelate(m: np.ndarray) -> np.ndarray:
        s, u = np.linalg.eigh(m @ m.T)
        return u @ np.diag(1.0 / np.sqrt(np.maximum(s, 1e-12))) @ u.T @ m

    w = decorrelate(w)
    shift = g.mean
    for _ in range(max_iter):
        cur = w.copy()

        def stats(batches, cur=cur):
            acc = np.zeros(k * k + k + 1)
            for pdf in batches:
                z = (pdf[cols].to_numpy(dtype=float) - shift) @ white
                gs = np.tanh(z @ cur.T)
                acc[:k * k] += (gs.T @ z).ravel()
                acc[k * k:k * k + k] += (1 - gs ** 2).sum(axis=0)
                acc[-1] += len(z)
            yield pd.DataFrame({"i": np.arange(len(acc), dtype=np.int64), "v": acc})

        rows = filled.mapInPandas(stats, "i long, v double").groupBy("i").agg(F.sum("v").alias("v")).collect()
        acc = np.zeros(k * k + k + 1)
        for r in rows:
            acc[r["i"]] = r["v"]
        n = acc[-1]
        new = acc[:k * k].reshape(k, k) / n - np.diag(acc[k * k:k * k + k] / n) @ cur
        new = decorrelate(new)
        done = np.max(np.abs(np.abs(np.einsum("ij,ij->i", new, cur)) - 1)) < tol
        w = new
        if done:
            break
    return white @ w.T, shift


def low_rank_l2_l1(df: DataFrame, cols: list[str], k: int, row_l2: float = 1.0, col_l1: float = 0.01,
                   iters: int = 20, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Fit X ~ A B (X: rows x m, nulls as 0) with loss ||X - AB||^2 + row_l2 ||A||^2 + col_l1 |B|_1
    by alternating minimisation; return (P, B) where a row's embedding is x @ P (m x k)
    and B (k x m) holds the column factors.

    Given B, every row's factors have the closed ridge form a = x B'(BB' + row_l2 I)^-1 = x P.
    Given A, each column of B is a lasso on A'A and A'x_j; both are summed from
    per-task partials in one pass, so only k x m statistics reach the driver.
    """
    from quarry.operators.linear import coordinate_descent

    m = len(cols)
    rng = np.random.default_rng(seed)
    b = np.abs(rng.normal(scale=0.1, size=(k, m)))
    x = df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols])
    p = b.T @ np.linalg.inv(b @ b.T + row_l2 * np.eye(k))
    for _ in range(iters):
        proj = p.copy()

        def partial(batches, proj=proj):
            acc = np.zeros(k * k + k * m + 1)
            for pdf in batches:
                v = pdf[cols].to_numpy(dtype=float)
                a = v @ proj
                acc[:k * k] += (a.T @ a).ravel()
                acc[k * k:k * k + k * m] += (a.T @ v).ravel()
                acc[-1] += len(v)
            yield pd.DataFrame({"i": np.arange(len(acc), dtype=np.int64), "v": acc})

        rows = x.mapInPandas(partial, "i long, v double").groupBy("i").agg(F.sum("v").alias("v")).collect()
        acc = np.zeros(k * k + k * m + 1)
        for r in rows:
            acc[r["i"]] = r["v"]
        ata = acc[:k * k].reshape(k, k)
        atx = acc[k * k:k * k + k * m].reshape(k, m)
        n = max(acc[-1], 1.0)
        b = np.column_stack([coordinate_descent(ata, atx[:, j], n, col_l1 / (2 * n), 1.0, start=b[:, j]) for j in range(m)])
        p = b.T @ np.linalg.inv(b @ b.T + row_l2 * np.eye(k))
    return p, b


def low_rank_fill(df: DataFrame, cols: list[str], key: str, rank: int, penalty: float = 0.1, iters: int = 15) -> DataFrame:
    """(key, cols) with missing values taken from a low-rank model of the standardised columns.

    Alternating least squares on the present values; each row's and each column's factors carry an L2
    penalty in proportion to its number of present values. It starts from the leading axes of the pairwise
    correlations, from where few steps are enough; random factors are still far off after 40. Given the column factors, a row's factors
    follow from that row alone, so a task solves its rows and adds up what they say about the columns:
    only those sums are shuffled. A row or column without any value gets the column mean.
    """
    rows, d = saved(df.select(key, *[F.col(c).cast("double").alias(c) for c in cols]), "low-rank-rows"), len(cols)
    st = rows.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)], *[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    mean, sd = (np.array([st[f"{s}{i}"] or default for i in range(d)]) for s, default in (("m", 0.0), ("s", 1.0)))
    rank = min(rank, d)
    sizes, axes = np.linalg.eigh(np.nan_to_num(pairwise_pearson(pairwise_moments(rows, cols))[1]))
    factors = axes[:, -rank:] * np.sqrt(np.maximum(sizes[-rank:], 0))

    def solved(squares: np.ndarray, products: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Factors from the sums of their counterparts' squares and products; zero where nothing is present."""
        ridge = np.where(n > 0, penalty * n, 1.0)[:, None, None] * np.eye(rank)
        return np.linalg.solve(squares.reshape(-1, rank, rank) + ridge, products[..., None])[..., 0]

    def pairs(f: np.ndarray) -> np.ndarray:
        return (f[:, :, None] * f[:, None, :]).reshape(len(f), -1)

    def row_factors(x: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, ...]:
        present = (~np.isnan(x)).astype(float)
        z = np.nan_to_num((x - mean) / sd)
        return present, z, solved(present @ pairs(factors), z @ factors, present.sum(axis=1))

    for _ in range(iters):
        def sums(batches, factors=factors):
            total = np.zeros((d, rank * rank + rank + 1))
            for b in batches:
                x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in b.columns]).astype(float)
                present, z, mine = row_factors(x, factors)
                total += np.hstack([present.T @ pairs(mine), z.T @ mine, present.sum(axis=0)[:, None]])
            return total.ravel()

        found = summed(rows.select(*cols), sums)
        if found is None:
            break
        found = found.reshape(d, -1)
        factors = solved(found[:, :rank * rank], found[:, rank * rank:-1], found[:, -1])

    def fill(batches):
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float)
            guess = row_factors(x, factors)[2] @ factors.T * sd + mean
            pdf[cols] = np.where(np.isnan(x), guess, x)
            yield pdf

    return rows.mapInPandas(fill, rows.schema)


def pair_components(df: DataFrame, key: str, cols: list[str], least: float = 0.7) -> DataFrame:
    """Both principal components of every pair of columns with `least` < |r| < 1, one row per row and pair.

    Correlation, means and axes of a pair come from the rows that have both values; rows that lack one
    get null components. Values are centred, not scaled; the first component has the larger variance, and
    the greatest loading of each is positive.
    """
    moments = pairwise_moments(df, cols)
    n, r = pairwise_pearson(moments)
    items = []
    for i, a in enumerate(cols):
        for j in range(i + 1, len(cols)):
            if not least < abs(r[i, j]) < 1:
                continue
            s, q, p = (moments[m] for m in ("s", "q", "p"))
            means = s[i, j] / n[i, j], s[j, i] / n[i, j]
            cross = p[i, j] - n[i, j] * means[0] * means[1]
            axes = np.linalg.eigh([[q[i, j] - n[i, j] * means[0] ** 2, cross], [cross, q[j, i] - n[i, j] * means[1] ** 2]])[1][:, ::-1]
            centred = [F.col(c).cast("double") - float(m + moments["shift"][k]) for c, m, k in ((a, means[0], i), (cols[j], means[1], j))]
            scores = []
            for axis in axes.T:
                axis = axis * np.sign(axis[np.abs(axis).argmax()])
                scores.append(centred[0] * float(axis[0]) + centred[1] * float(axis[1]))
            items.append(F.struct(F.lit(a).alias("col_a"), F.lit(cols[j]).alias("col_b"), scores[0].alias("comp_1"), scores[1].alias("comp_2")))
    kinds = "array<struct<col_a: string, col_b: string, comp_1: double, comp_2: double>>"
    pairs = F.array(*items) if items else F.array().cast(kinds)
    return df.select(key, F.explode(pairs).alias("_pair")).select(key, "_pair.*")
