"""A small convolutional network for square grey images, trained over all tasks.

Every round is one pass: each task starts from the same weights, takes gradient steps over
its own images batch by batch, and what it ends with is averaged over all tasks, weighted by
images. Memory in a task is bounded by one Arrow batch, and a lost task runs again.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.sums import summed

log = logging.getLogger(__name__)

KERNEL = 5


def _windows(x: np.ndarray) -> np.ndarray:
    """The neighbourhood of every place that a kernel fits on, one per row, for images (n, side, side, channels)."""
    seen = np.lib.stride_tricks.sliding_window_view(x, (KERNEL, KERNEL), axis=(1, 2))
    return seen.reshape(-1, x.shape[3] * KERNEL * KERNEL)


def _spread_windows(grad: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
    """The sum for every pixel over all neighbourhoods that it is in; the transpose of `_windows`."""
    n, side, _, channels = shape
    places = side - KERNEL + 1
    grad, out = grad.reshape(n, places, places, channels, KERNEL, KERNEL), np.zeros(shape, grad.dtype)
    for i in range(KERNEL):
        for j in range(KERNEL):
            out[:, i:i + places, j:j + places] += grad[..., i, j]
    return out


@dataclass
class ConvNet:
    """Two layers of convolution, each followed by the maximum of 2 x 2 places and by cutting off
    negative values, then one linear layer with a probability per class."""

    side: int
    classes: int
    channels: tuple[int, int] = (8, 16)
    weights: np.ndarray | None = None

    def __post_init__(self) -> None:
        first = self.side - KERNEL + 1
        second = first // 2 - KERNEL + 1
        if first % 2 or second % 2 or second < 2:
            raise ValueError(f"images of {self.side} x {self.side} can't be halved twice")
        inputs = (KERNEL ** 2, self.channels[0] * KERNEL ** 2, (second // 2) ** 2 * self.channels[1])
        self.shapes = list(zip(inputs, (*self.channels, self.classes)))
        if self.weights is None:
            rng = np.random.default_rng(5)
            self.weights = np.concatenate([np.append(rng.normal(0, (2 / a) ** 0.5, a * b), np.zeros(b)) for a, b in self.shapes])

    def _layers(self, flat: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Views of a flat vector as the weights and offsets of each layer."""
        parts = np.split(flat, np.cumsum([(a + 1) * b for a, b in self.shapes])[:-1])
        return [(p[:a * b].reshape(a, b), p[a * b:]) for p, (a, b) in zip(parts, self.shapes)]

    def _forward(self, x: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """Class probabilities, and what each layer saw."""
        *convolutions, (w, b) = self._layers(weights)
        x, seen = x.reshape(len(x), self.side, self.side, 1), []
        for kernel, offset in convolutions:
            windows, places = _windows(x), x.shape[1] - KERNEL + 1
            blocks = (windows @ kernel + offset).reshape(len(x), places // 2, 2, places // 2, 2, -1)
            top = blocks.max(axis=(2, 4), keepdims=True)
            seen.append((x.shape, windows, blocks, top))
            x = np.maximum(top[:, :, 0, :, 0], 0)
        flat = x.reshape(len(x), -1)
        score = flat @ w + b
        odds = np.exp(score - score.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True), [*seen, (x.shape, flat)]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """One row of class probabilities per row of pixels."""
        parts = [self._forward(x[i:i + 256], self.weights)[0] for i in range(0, len(x), 256)]
        return np.concatenate(parts) if parts else np.zeros((0, self.classes))

    def gradient(self, x: np.ndarray, label: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The slope of the mean log loss of `weights`."""
        out = np.zeros_like(weights)
        layers, slopes = self._layers(weights), self._layers(out)
        error, (*seen, (shape, flat)) = self._forward(x, weights)
        error[np.arange(len(x)), label] -= 1
        error /= len(x)
        slopes[-1][0][:], slopes[-1][1][:] = flat.T @ error, error.sum(axis=0)
        error = (error @ layers[-1][0].T).reshape(shape)
        for i in reversed(range(len(seen))):
            shape, windows, blocks, top = seen[i]
            # Only the largest place of each block passed on; equal ones share.
            won = (blocks == top) & (top > 0)
            share = won / np.maximum(won.sum(axis=(2, 4), keepdims=True), 1)
            error = (share * error[:, :, None, :, None]).astype(x.dtype).reshape(len(windows), -1)
            slopes[i][0][:], slopes[i][1][:] = windows.T @ error, error.sum(axis=0)
            if i:
                error = _spread_windows(error @ layers[i][0].T, shape)
        return out


def train_convnet(images: DataFrame, side: int, classes: int, rounds: int = 15, rate: float = 0.05, batch: int = 32) -> ConvNet:
    """Fit a network on `images` (pixels: side * side numbers from 0 to 1, label: 0 to classes - 1).

    Rows without a label are passed over. Without any labelled row the weights stay as drawn.
    The rate falls evenly to a tenth of `rate` in the last round.
    """
    net = ConvNet(side, classes)
    rows = images.filter("label is not null").select(F.col("pixels").cast("array<float>"), F.col("label").cast("int"))
    for r in range(rounds):
        start, step = net.weights, rate * (1 - 0.9 * r / max(rounds - 1, 1))

        def fitted(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
            weights, speed, n = start.astype(np.float32), np.zeros(len(start), np.float32), 0
            for b in batches:
                x = b.column("pixels").flatten().to_numpy().reshape(-1, side * side)
                label = b.column("label").to_numpy()
                order = np.random.default_rng([r, n]).permutation(len(x))
                for i in range(0, len(x), batch):
                    at = order[i:i + batch]
                    speed = 0.9 * speed - step * net.gradient(x[at], label[at], weights)
                    weights = weights + speed
                n += len(x)
            return np.append(weights.astype(float) * n, n) if n else None

        total = summed(rows, fitted)
        if total is None:
            break
        net.weights = total[:-1] / total[-1]
        log.info("round %d of %d over %d images", r + 1, rounds, total[-1])
    return net


def classify(images: DataFrame, net: ConvNet) -> DataFrame:
    """`images` (with pixels) with the likeliest class as `pred` and its probability as `prob`, in place of the pixels."""
    kept = [f for f in images.schema.fields if f.name != "pixels"]
    schema = T.StructType([*kept, T.StructField("pred", T.IntegerType()), T.StructField("prob", T.DoubleType())])

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            p = net.probabilities(np.array(frame["pixels"].tolist(), float).reshape(len(frame), -1))
            yield frame.drop(columns="pixels").assign(pred=p.argmax(axis=1), prob=p.max(axis=1))

    return images.mapInPandas(score, schema)
