"""Text quality from good examples and unlabelled text alone.

Bad text comes in too many kinds to label them all, so the model learns from trusted positives,
from the whole corpus, which mixes good and bad, and from the share of good text in it. The risk
of a score f is

    prior * E_good[loss(f)] + max(0, E_all[loss(-f)] - prior * E_good[loss(-f)])

The second part estimates the loss on bad text, which can't be negative; where it would be, the
model has begun to learn single texts and is led back. The loss is the square (1 - f)^2 / 4 and f
is linear in measures of a text, so means and second moments say all about the corpus: one pass
over all documents gathers them, and the risk is then minimised exactly, without a sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import NOT_SPACE, map_texts, word_hashes
from quarry.operators.sums import summed

# Kinds of bytes whose shares are measured: each ASCII sign, capitals, small letters, digits, blanks, line ends, non-ASCII.
_SIGNS = [c for c in range(33, 127) if not chr(c).isalnum()]
_KIND = np.full(256, len(_SIGNS) + 6)
_KIND[_SIGNS] = np.arange(len(_SIGNS))
for _i, _span in enumerate((range(65, 91), range(97, 123), range(48, 58), [32], [9, 10, 13], range(128, 256))):
    _KIND[list(_span)] = len(_SIGNS) + _i
_N_KINDS = len(_SIGNS) + 7

# A measure counts up to each of these bounds, so that the model can tell some from much.
BOUNDS = np.array([0.01, 0.03, 0.1, 0.3, 1.0])
RIDGE = 5e-4
MEASURES = "measures array<double>"


def measures(texts: pa.Array) -> np.ndarray:
    """A row of measures between 0 and 1 for each text: shares of the kinds of bytes, of words that repeat
    the one before or any before, shortness of text, length of words. Null and empty texts are all 0 but for their shortness."""
    n = len(texts)
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + n + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    size = np.diff(offsets)
    counts = np.bincount(np.repeat(np.arange(n) * _N_KINDS, size) + _KIND[data], minlength=n * _N_KINDS).reshape(n, -1)
    words, starts = word_hashes(texts, NOT_SPACE)
    n_words = np.diff(starts)
    text = np.repeat(np.arange(n), n_words)

    def repeats(words: np.ndarray, text: np.ndarray) -> np.ndarray:
        same = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
        return np.bincount(text[1:][same], minlength=n) / np.maximum(n_words, 1)

    order = np.lexsort((words, text))
    shares = [counts / np.maximum(size, 1)[:, None], repeats(words, text)[:, None], repeats(words[order], text[order])[:, None],
              8 / (8 + n_words)[:, None], np.minimum(size / np.maximum(n_words, 1) / 40, 1)[:, None]]
    return np.concatenate(shares, axis=1)


def _inputs(measured: np.ndarray) -> np.ndarray:
    """What the model is linear in: a constant, and each measure up to each bound."""
    steps = np.minimum(measured[:, :, None] / BOUNDS, 1).reshape(len(measured), -1)
    return np.concatenate([np.ones((len(measured), 1)), steps], axis=1)


def _moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
    """Second moments of the inputs (the constant among them, so means too) of good texts, then of all."""
    total = None
    for batch in batches:
        if batch.num_rows:
            x = _inputs(np.stack(batch.column("measures").to_numpy(zero_copy_only=False)))
            good = x[batch.column("good").to_numpy(zero_copy_only=False)]
            here = np.stack([good.T @ good, x.T @ x])
            total = here if total is None else total + here
    return None if total is None else total.ravel()


def least_risk(good: np.ndarray, every: np.ndarray, prior: float, steps: int = 200) -> np.ndarray:
    """Weights of the least non-negative risk, from the mean second moments of good texts and of all."""
    damped = every + RIDGE * np.eye(len(every))
    # The least risk without the bound at zero, from where every step either lowers the risk or leads the bad text's part back up.
    weights = np.linalg.solve(damped, 2 * prior * good[0] - every[0])
    best, least = weights, np.inf
    for _ in range(steps):
        bad = ((every[0, 0] + 2 * every[0] @ weights + weights @ every @ weights)
               - prior * (1 + 2 * good[0] @ weights + weights @ good @ weights)) / 4
        risk = prior * (1 - 2 * good[0] @ weights + weights @ good @ weights) / 4 + max(0.0, bad) + RIDGE * weights @ weights / 4
        if risk < least:
            best, least = weights, risk
        bad_slope = (every[0] + every @ weights - prior * (good[0] + good @ weights)) / 2
        slope = -bad_slope if bad < 0 else prior * (good @ weights - good[0]) / 2 + bad_slope + RIDGE * weights / 2
        weights = weights - 0.2 * np.linalg.solve(damped, slope)
    return best


class QualityModel:
    """A fitted score; without anything to learn from (`weights` is None) every text scores `prior`."""

    def __init__(self, weights: np.ndarray | None, prior: float):
        self.weights, self.prior = weights, prior

    def score(self, docs: DataFrame) -> DataFrame:
        """Each row of `docs` (with text) as struct `row`, with `score`, the probability that its whole text is good.

        A null text counts as empty, which is judged as a very short one; repeated rows get equal scores.
        """
        weights, prior = self.weights, self.prior

        def scores(texts: pa.Array) -> list[pa.Array]:
            if weights is None:
                return [pa.array(np.full(len(texts), prior))]
            return [pa.array(np.clip((_inputs(measures(texts)) @ weights + 1) / 2, 0, 1))]

        return map_texts(docs, "score double", lambda: scores)


def fit_quality(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> QualityModel:
    """Learn from all `docs` (doc_id, text) and those that `labels` (doc_id, good) marks with 1.

    `prior` is the share of good texts among all; by default it is that among the labelled ones, which
    then have to be drawn evenly. Labels of 0 serve for nothing else. Of labels that repeat an id
    the greatest counts, nulls are left out, and without any label the prior is taken as one half.
    """
    labels = labels.select("doc_id", "good").dropna().groupBy("doc_id").agg(F.max("good").alias("good"))
    n, n_good = labels.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.expr("cast(good = 1 as long)")), F.lit(0))).first()
    if prior is None:
        prior = n_good / n if n else 0.5
    measured = map_texts(docs.select("doc_id", "text"), MEASURES, lambda: lambda texts: [pa.array(list(measures(texts)), pa.list_(pa.float64()))])
    marked = measured.select(F.col("row.doc_id").alias("doc_id"), "measures").join(
        labels.filter("good = 1").select("doc_id", F.lit(True).alias("good")), "doc_id", "left").select("measures", F.coalesce("good", F.lit(False)).alias("good"))
    sums = summed(marked, _moments)
    if sums is None:
        return QualityModel(None, prior)
    side = int(round((len(sums) / 2) ** 0.5))
    good, every = sums.reshape(2, side, side)
    if not good[0, 0]:
        return QualityModel(None, prior)
    return QualityModel(least_risk(good / good[0, 0], every / every[0, 0], prior), prior)
