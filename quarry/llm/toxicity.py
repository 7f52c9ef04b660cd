"""Toxicity by a classifier chain.

Categories are predicted one after another by linear models over the words of a
text. The first model also sees measures of its form (see `quality`), each later one
the probabilities of the earlier categories, and through them the form. For
training, those come from models that never saw the document (out of fold), so
that the later models learn how far the earlier ones can be trusted.

The labelled texts are few and bounded, so each model is fitted by one task, and the
models of all folds side by side; the texts to be judged are scored by all tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.quality import measures
from quarry.llm.words import LETTERS_DIGITS, frugal, map_texts, word_hashes
from quarry.session import saved

FOLDS = 3
# Besides whole words, their first bytes count, as inflected forms share a stem.
STEMS = (4, 6)
# Labelled texts that must have a word for it to count: one that fewer have names single texts.
LEAST_TEXTS = 3
# Weight of the L1 penalty, which leaves only telling words in a model, and steps of the fit.
PENALTY = 0.002
STEPS = 120
# Words are scaled by their spread, but as if this share of the texts had them at least, so that rare ones need more proof.
LEAST_SHARE = 0.001
# Terms that are handled at a time, so that what is computed from them stays small beside their numbers.
SLICE = 1 << 18


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words and word beginnings of each text as 64-bit hashes, and the offsets of the texts in them."""
    parts = [word_hashes(texts, LETTERS_DIGITS, first=n) for n in (None, *STEMS)]
    terms = np.concatenate([p[0] for p in parts])
    text = np.concatenate([np.repeat(np.arange(len(texts)), np.diff(p[1])) for p in parts])
    order = np.lexsort((terms, text))
    terms, text = terms[order], text[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])
    return terms[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _sums(values: np.ndarray, places: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sums of `values[places]` over the runs of places between the offsets; empty runs are 0."""
    total, at = np.zeros(len(offsets) - 1), 0
    while at < len(total):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE, "right")) - 1)
        runs = offsets[at:end + 1]
        full = np.flatnonzero(np.diff(runs))
        if len(full):
            total[at + full] = np.add.reduceat(values[places[runs[0]:runs[-1]]], runs[full] - runs[0])
        at = end
    return total


class LinearModel:
    """Weights of terms (sorted hashes) and of further inputs, and a constant."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, more: np.ndarray, constant: float):
        self.terms, self.weights, self.more, self.constant = terms, weights, more, constant

    def probability(self, terms: np.ndarray, offsets: np.ndarray, more: np.ndarray) -> np.ndarray:
        score = np.full(len(offsets) - 1, self.constant) + more @ self.more
        if len(self.terms):
            at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
            score += _sums(np.append(self.weights, 0.0), np.where(self.terms[at] == terms, at, len(self.terms)), offsets)
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _numbered(parts: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of all parts, sorted, and the place of every term in them. Each part is numbered
    by itself at first, so that never more than one is held beside the numbers, which take half the room."""
    own, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)]
    for part in parts:
        for at in range(0, len(part), SLICE):
            known, place = np.unique(part[at:at + SLICE], return_inverse=True)
            own.append(known)
            places.append(place.astype(np.int32))
    known = np.unique(np.concatenate(own))
    for i, terms in enumerate(own):
        places[i] = np.searchsorted(known, terms).astype(np.int32)[places[i]]
    return known, np.concatenate(places)


def _by_word(column: np.ndarray, offsets: np.ndarray, word_offsets: np.ndarray, parts: int = 8) -> np.ndarray:
    """The texts that have each word, in order, some words at a time; `column` has the words of each text."""
    found = np.empty(len(column), np.int32)
    cuts = np.unique(np.searchsorted(word_offsets, np.linspace(0, len(column), parts + 1)))
    for a, b in zip(cuts, cuts[1:]):
        here = np.flatnonzero((column >= a) & (column < b))
        text = np.searchsorted(offsets, here, "right") - 1
        found[word_offsets[a]:word_offsets[b]] = text[np.argsort(column[here], kind="stable")]
    return found


def fit_linear(terms: np.ndarray, offsets: np.ndarray, more: np.ndarray, truth: np.ndarray) -> LinearModel:
    """Logistic regression with an L1 penalty on the terms of texts and further inputs."""
    return _fit_numbered(*_numbered([terms]), offsets, more, truth)


def _fit_numbered(known: np.ndarray, column: np.ndarray, offsets: np.ndarray, more: np.ndarray, truth: np.ndarray) -> LinearModel:
    """As `fit_linear`, for terms given by their places in `known`, by accelerated proximal steps. Inputs are
    scaled by their spread, so that the penalty treats rare and common words alike."""
    parts = [column[at:at + SLICE] for at in range(0, len(column), SLICE)]
    count = sum((np.bincount(part, minlength=len(known)) for part in parts), np.zeros(len(known), int))
    kept = count >= LEAST_TEXTS
    offsets = np.concatenate([[0], np.cumsum(_sums(kept.astype(float), column, offsets).astype(int))])
    number = np.cumsum(kept, dtype=np.int32) - 1
    column = np.concatenate([np.zeros(0, np.int32), *[number[part[kept[part]]] for part in parts]])
    known, count = known[kept], count[kept]
    share = count / len(truth)
    # The same entries word by word, to add up what all texts say about a word.
    word_offsets = np.concatenate([[0], np.cumsum(count)])
    by_word = _by_word(column, offsets, word_offsets)
    scale = 1 / np.sqrt(np.maximum(share * (1 - share), LEAST_SHARE))
    more_scale = 1 / np.maximum(more.std(axis=0), 1e-6)
    n_words = len(known)

    def times(w: np.ndarray) -> np.ndarray:
        """Centred and scaled inputs times the weights."""
        scaled = w[:n_words] * scale
        return _sums(scaled, column, offsets) - share @ scaled + (more - more.mean(axis=0)) @ (w[n_words:] * more_scale)

    def slopes(r: np.ndarray) -> np.ndarray:
        return np.concatenate([(_sums(r, by_word, word_offsets) - share * r.sum()) * scale,
                               (more - more.mean(axis=0)).T @ r * more_scale]) / len(truth)

    # The greatest curvature, by power iteration, bounds the step.
    v = np.random.default_rng(0).normal(size=n_words + more.shape[1])
    for _ in range(12):
        v = v / max(np.linalg.norm(v), 1e-12)
        v = slopes(times(v))
    # A text weighs p(1 - p), on average less than at the start, where all have the same p.
    rate = np.clip(truth.mean(), 1e-3, 1 - 1e-3)
    step = 1 / max(min(0.3, 1.5 * rate * (1 - rate)) * np.linalg.norm(v), 1e-6)
    w = ahead = np.zeros(n_words + more.shape[1])
    constant, pace = np.log(rate / (1 - rate)), 1.0
    for _ in range(STEPS):
        error = 1 / (1 + np.exp(-np.clip(times(ahead) + constant, -30, 30))) - truth
        moved = ahead - step * slopes(error)
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * PENALTY, 0)
        constant -= 2 * error.mean()
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        w, ahead, pace = moved, moved + (pace - 1) / faster * (moved - w), faster
    words, others = w[:n_words] * scale, w[n_words:] * more_scale
    constant = constant - share @ words - more.mean(axis=0) @ others
    return LinearModel(known[words != 0], words[words != 0], others, float(constant))


class ToxicityChain:
    """Fitted models for `categories`, in order; without any labelled text every probability is 0."""

    def __init__(self, categories: tuple[str, ...], models: list[LinearModel]):
        self.categories, self.models = categories, models

    def score(self, docs: DataFrame) -> DataFrame:
        """Each row of `docs` (with text) as struct `row`, with the probability p_<category> of each category.

        Null or empty texts are judged as texts without any known word; repeated rows get equal results.
        """
        models, n_categories = self.models, len(self.categories)

        def judge(texts: pa.Array) -> list[pa.Array]:
            found = np.zeros((len(texts), n_categories))
            if models:
                form, (terms, offsets) = measures(texts), text_terms(texts)
                for i, model in enumerate(models):
                    found[:, i] = model.probability(terms, offsets, found[:, :i] if i else form)
            return [pa.array(p) for p in found.T]

        return map_texts(docs, ", ".join(f"p_{c} double" for c in self.categories), lambda: judge)


def _fit_parts(rows: DataFrame, i: int, n_folds: int) -> tuple[LinearModel, dict[str, float]]:
    """Fit category `i` on all rows (fold -1) and without each of `n_folds` folds, a task for each.

    Returns the model of all rows, and the probability of each row's text by the model that had not seen it.
    """
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []

        def terms() -> Iterator[np.ndarray]:
            for b in batches:
                # Copies, as a column would keep its whole batch.
                found.append([np.array(b.column(c).to_numpy()) for c in ("part", "key", "fold")]
                             + [b.column("terms").value_lengths().to_numpy()]
                             + [np.stack(b.column(c).to_numpy(zero_copy_only=False)) for c in ("given", "truth")])
                yield b.column("terms").flatten().to_numpy().view(np.uint64)

        known, column = _numbered(terms())
        part, key, fold, size, given, truth = (np.concatenate(c) for c in zip(*found))
        # In an order that no task can change.
        order, ends = np.argsort(key), np.cumsum(size)

        def some(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return (np.concatenate([np.zeros(0, np.int32), *[column[ends[r] - size[r]:ends[r]] for r in rows]]),
                    np.concatenate([[0], np.cumsum(size[rows])]))

        seen, unseen = order[fold[order] != part[0]], order[fold[order] == part[0]]
        model = _fit_numbered(known, *some(seen), given[seen], truth[seen, i])
        places, offsets = some(unseen)
        out = model.probability(known[places], offsets, given[unseen])
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(part[:1], pa.int32()), "terms": pa.array([model.terms.view(np.int64)]), "weights": pa.array([model.weights]),
            "more": pa.array([model.more], pa.list_(pa.float64())), "constant": [model.constant],
            "keys": pa.array([key[unseen]], pa.list_(pa.int64())), "out": pa.array([out], pa.list_(pa.float64()))})

    kinds = ("part int, terms array<long>, weights array<double>, more array<double>, constant double, keys array<long>, out array<double>")
    parts = rows.withColumn("part", F.explode(F.array(*[F.lit(k) for k in range(-1, n_folds)])))
    fits = sorted(parts.groupBy("part").applyInArrow(frugal(fit), kinds).collect())
    first = fits[0]
    model = LinearModel(np.array(first["terms"], np.int64).view(np.uint64), np.array(first["weights"], float),
                        np.array(first["more"], float), first["constant"])
    return model, {k: p for f in fits[1:] for k, p in zip(f["keys"], f["out"])}


def fit_chain(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...], max_labelled: int = 20_000) -> ToxicityChain:
    """Fit a chain on at most `max_labelled` labelled documents, drawn by a hash of their id.

    `labels` has doc_id and a 0/1 column per category; rows with a null in any of them are left out,
    and of labels that repeat an id the greatest counts. Equal texts count once, under their
    greatest labels, so that a text copied many times weighs no more than any other.
    """
    known = (labels.select("doc_id", *[F.col(c).cast("double").alias(c) for c in categories]).dropna()
             .groupBy("doc_id").agg(*[F.max(c).alias(c) for c in categories])
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    texts = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
             .groupBy(F.xxhash64("text").alias("key")).agg(F.first("text").alias("text"), F.array(*[F.max(c) for c in categories]).alias("truth")))

    def inputs(column: pa.Array) -> list[pa.Array]:
        found, offsets = text_terms(column)
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found.view(np.int64))),
                pa.array(list(measures(column)), pa.list_(pa.float64()))]

    rows = saved(map_texts(texts, "terms array<long>, given array<double>", lambda: inputs).select(
        F.col("row.key").alias("key"), F.col("row.truth").alias("truth"), "terms", "given",
        F.pmod("row.key", F.lit(FOLDS)).cast("int").alias("fold")), "labelled-terms")
    if rows.isEmpty():
        return ToxicityChain(categories, [])
    models = []
    for i in range(len(categories)):
        last = i + 1 == len(categories)
        model, out = _fit_parts(rows, i, 0 if last else FOLDS)
        models.append(model)
        if not last:
            # A number for each labelled text, so no more than `max_labelled`.
            unseen = rows.sparkSession.createDataFrame(list(out.items()), "key long, p double")
            rows = rows.join(F.broadcast(unseen), "key").withColumn("given", F.concat("given", F.array("p")) if i else F.array("p")).drop("p")
    return ToxicityChain(categories, models)
