"""Small NumPy helpers for one grey-scale image (a 2-D array), used inside
Arrow-batched `mapInPandas` tasks: cropping to the ink, bilinear resizing,
centred padding and rotation about the centre."""

from __future__ import annotations

import numpy as np


def ink_box(img: np.ndarray, threshold: float) -> tuple[int, int, int, int] | None:
    """(top, bottom, left, right) of the pixels >= threshold, or None for a blank image."""
    rows = np.flatnonzero((img >= threshold).any(axis=1))
    cols = np.flatnonzero((img >= threshold).any(axis=0))
    if rows.size == 0:
        return None
    return int(rows[0]), int(rows[-1]), int(cols[0]), int(cols[-1])


def resize(img: np.ndarray, height: int, width: int) -> np.ndarray:
    """Bilinear resize with pixel centres aligned (corner pixels map to corners)."""
    h, w = img.shape
    ys = np.linspace(0, h - 1, height) if height > 1 else np.array([(h - 1) / 2])
    xs = np.linspace(0, w - 1, width) if width > 1 else np.array([(w - 1) / 2])
    y0 = np.floor(ys).astype(int)
    x0 = np.floor(xs).astype(int)
    y1 = np.minimum(y0 + 1, h - 1)
    x1 = np.minimum(x0 + 1, w - 1)
    fy = (ys - y0)[:, None]
    fx = (xs - x0)[None, :]
    top = img[np.ix_(y0, x0)] * (1 - fx) + img[np.ix_(y0, x1)] * fx
    bottom = img[np.ix_(y1, x0)] * (1 - fx) + img[np.ix_(y1, x1)] * fx
    return top * (1 - fy) + bottom * fy


def pad_centre(img: np.ndarray, size: int) -> np.ndarray:
    """Place the image in the middle of a size x size zero canvas."""
    out = np.zeros((size, size), dtype=float)
    h, w = img.shape
    t, l = (size - h) // 2, (size - w) // 2
    out[t:t + h, l:l + w] = img
    return out


def rotate(img: np.ndarray, degrees: float, canvas: int) -> np.ndarray:
    """Rotate about the centre on a canvas x canvas zero background (bilinear
    sampling of the inverse map), then resize back to the input size."""
    h, w = img.shape
    big = pad_centre(img, canvas)
    c = (canvas - 1) / 2.0
    a = np.deg2rad(degrees)
    yy, xx = np.mgrid[0:canvas, 0:canvas].astype(float)
    sx = np.cos(a) * (xx - c) + np.sin(a) * (yy - c) + c
    sy = -np.sin(a) * (xx - c) + np.cos(a) * (yy - c) + c
    x0, y0 = np.floor(sx).astype(int), np.floor(sy).astype(int)
    fx, fy = sx - x0, sy - y0

    def at(y, x):
        ok = (y >= 0) & (y < canvas) & (x >= 0) & (x < canvas)
        return np.where(ok, big[np.clip(y, 0, canvas - 1), np.clip(x, 0, canvas - 1)], 0.0)

    out = (at(y0, x0) * (1 - fx) * (1 - fy) + at(y0, x0 + 1) * fx * (1 - fy)
           + at(y0 + 1, x0) * (1 - fx) * fy + at(y0 + 1, x0 + 1) * fx * fy)
    return resize(out, h, w)
