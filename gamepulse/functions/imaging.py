"""Edges, text-like regions and main colours of decoded images (NumPy, run inside Spark tasks).

These follow connected pixels or repeat until they settle, which rows of pixels can't express in one pass. Edges follow
Canny (1986) with a 3x3 Sobel gradient, L1 magnitude, non-maximum suppression and hysteresis; exact parity with any
particular library is not claimed. Images are given as (height, width), or as a stack of one size, which is measured at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd

TAN_22_5 = 0.4142135623730951
TAN_67_5 = 2.414213562373095


def grey(rgb: np.ndarray) -> np.ndarray:
    return np.round(0.299 * rgb[..., 0] + 0.587 * rgb[..., 1] + 0.114 * rgb[..., 2])


def _pad(g: np.ndarray) -> np.ndarray:
    """Images with one more pixel on each side, mirrored at the border."""
    mode = "reflect" if min(g.shape[-2:]) > 1 else "symmetric"
    return np.pad(g, [(0, 0)] * (g.ndim - 2) + [(1, 1)] * 2, mode=mode)


def canny(g: np.ndarray, low: float = 50, high: float = 150) -> np.ndarray:
    p = _pad(g)
    gx = (p[..., :-2, 2:] + 2 * p[..., 1:-1, 2:] + p[..., 2:, 2:]) - (p[..., :-2, :-2] + 2 * p[..., 1:-1, :-2] + p[..., 2:, :-2])
    gy = (p[..., 2:, :-2] + 2 * p[..., 2:, 1:-1] + p[..., 2:, 2:]) - (p[..., :-2, :-2] + 2 * p[..., :-2, 1:-1] + p[..., :-2, 2:])
    ax, ay = np.abs(gx), np.abs(gy)
    m = np.pad(ax + ay, [(0, 0)] * (g.ndim - 2) + [(1, 1)] * 2)
    horiz = ay <= ax * TAN_22_5
    vert = ay >= ax * TAN_67_5
    falling = gx * gy < 0
    c = m[..., 1:-1, 1:-1]
    left, right = m[..., 1:-1, :-2], m[..., 1:-1, 2:]
    up, down = m[..., :-2, 1:-1], m[..., 2:, 1:-1]
    ul, dr = m[..., :-2, :-2], m[..., 2:, 2:]
    ur, dl = m[..., :-2, 2:], m[..., 2:, :-2]
    diag_a = np.where(falling, ur, ul)
    diag_b = np.where(falling, dl, dr)
    local_max = np.where(horiz, (c > left) & (c >= right),
                         np.where(vert, (c > up) & (c >= down), (c > diag_a) & (c > diag_b)))
    cand = local_max & (c > low)
    return hysteresis(cand, cand & (c > high))


def hysteresis(cand: np.ndarray, strong: np.ndarray) -> np.ndarray:
    """The 8-connected candidate regions that hold a strong pixel."""
    labels, n = components(cand, eight=True)
    return _marked(labels, n, labels[strong & cand])


def _marked(labels: np.ndarray, n: int, wanted: np.ndarray) -> np.ndarray:
    """Where ``labels`` (0 to n, 0 for background) has one of the wanted labels."""
    keep = np.zeros(n + 1, bool)
    keep[wanted] = True
    keep[0] = False
    return keep[labels]


def _window_extreme(a: np.ndarray, k: int, fn, fill: float) -> np.ndarray:
    """Separable k x k max/min filter, anchor at k // 2, outside ignored."""
    out = a
    for axis in (a.ndim - 2, a.ndim - 1):
        pad = [(0, 0)] * a.ndim
        pad[axis] = (k // 2, k - 1 - k // 2)
        out = np.moveaxis(np.pad(out, pad, constant_values=fill), axis, 0)
        span = 1  # so many neighbours each value covers
        while span < k:
            step = min(span, k - span)
            out, span = fn([out[:-step], out[step:]], axis=0), span + step
        out = np.moveaxis(out, 0, axis)
    return out


def _runs(mask: np.ndarray):
    """Row, start and end (exclusive) of every horizontal run of True pixels, in raster order."""
    h, w = mask.shape
    padded = np.zeros((h, w + 2), dtype=np.int8)
    padded[:, 1:-1] = mask
    d = np.diff(padded, axis=1)
    rows, starts = np.nonzero(d == 1)
    _, ends = np.nonzero(d == -1)
    return rows, starts, ends


def components(mask: np.ndarray, eight: bool):
    """Connected-component labels (1..n, 0 for background) and n, vectorised over row runs; images in a stack stay apart.

    Runs on adjacent rows that touch (overlap, or meet diagonally for
    8-connectivity) are joined by a hook-and-compress union-find in NumPy, so
    the work grows with the number of runs rather than with Python steps per
    pixel.
    """
    if mask.ndim == 3:  # one below the other, with an empty row after each
        labels, n = components(np.pad(mask, [(0, 0), (0, 1), (0, 0)]).reshape(-1, mask.shape[2]), eight)
        return labels.reshape(len(mask), -1, mask.shape[2])[:, :-1], n
    h, w = mask.shape
    labels = np.zeros((h, w), dtype=np.int32)
    rows, starts, ends = _runs(mask)
    n_runs = len(rows)
    if n_runs == 0:
        return labels, 0
    k = 1 if eight else 0
    stride = w + 2
    g_start, g_end = rows * stride + starts, rows * stride + ends
    # Runs of the next row that touch each run: ends past start - k and starts before end + k.
    lo = np.searchsorted(g_end, g_start + stride - k, side="right")
    hi = np.searchsorted(g_start, g_end + stride + k, side="left")
    counts = np.maximum(hi - lo, 0)
    a = np.repeat(np.arange(n_runs), counts)
    b = np.repeat(lo - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    parent = np.arange(n_runs)
    while len(a):
        pa, pb = parent[a], parent[b]
        if (pa == pb).all():
            break
        m = np.minimum(pa, pb)
        np.minimum.at(parent, pa, m)
        np.minimum.at(parent, pb, m)
        while True:
            nxt = parent[parent]
            if (nxt == parent).all():
                break
            parent = nxt
    roots, run_label = np.unique(parent, return_inverse=True)
    lengths = ends - starts
    offsets = np.repeat(rows * w + starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    labels.ravel()[offsets] = np.repeat(run_label + 1, lengths)
    return labels, len(roots)


def text_regions(g: np.ndarray, kernel: int = 18, min_aspect: float = 0.2, max_aspect: float = 5.0,
                 min_area: float = 100.0) -> np.ndarray:
    """Text-like outer regions of each image after a kernel x kernel closing of its grey levels.

    Any non-zero pixel is foreground. A region's area is that of the polygon
    through its boundary pixel centres (Pick's theorem on the filled region).
    """
    # Where the closed grey levels aren't 0 is the closing of where the levels aren't 0.
    closed = _window_extreme(_window_extreme(g > 0, kernel, np.any, False), kernel, np.all, True)
    h, w = g.shape[-2:]
    bg = ~closed.reshape(-1, h, w)
    bl, n = components(bg, eight=False)
    outside = _marked(bl, n, np.concatenate([bl[:, [0, -1]].ravel(), bl[:, :, [0, -1]].ravel()]))
    labels, n = components(~outside, eight=True)
    around = np.pad(outside, [(0, 0), (1, 1), (1, 1)], constant_values=True)
    touches = around[:, :-2, 1:-1] | around[:, 2:, 1:-1] | around[:, 1:-1, :-2] | around[:, 1:-1, 2:]
    image, ys, xs = np.nonzero(labels)
    lab = labels[image, ys, xs] - 1
    size = np.bincount(lab, minlength=n)
    boundary = np.bincount(lab, weights=touches[image, ys, xs], minlength=n)
    x_lo, x_hi, y_lo, y_hi = np.full(n, w), np.full(n, -1), np.full(n, h), np.full(n, -1)
    np.minimum.at(x_lo, lab, xs)
    np.maximum.at(x_hi, lab, xs)
    np.minimum.at(y_lo, lab, ys)
    np.maximum.at(y_hi, lab, ys)
    aspect = (x_hi - x_lo + 1) / (y_hi - y_lo + 1)
    found = (min_aspect < aspect) & (aspect < max_aspect) & (size - boundary / 2.0 - 1.0 > min_area)
    image_of = np.zeros(n, int)
    image_of[lab] = image
    return np.bincount(image_of[found], minlength=len(bg)).reshape(g.shape[:-2])


class _Nearest:
    """The nearest centre of each pixel of ``x`` (3, images, pixels), in ``at``, and its squared distance, in ``least``.

    All centres use the same memory, and no step branches on single pixels, which is slow.
    """

    def __init__(self, x: np.ndarray):
        self.x, self.d = x, np.empty(x.shape)
        self.at, self.closer, self.least = np.zeros(x.shape[1:], np.int8), np.empty(x.shape[1:], bool), np.full(x.shape[1:], np.inf)

    def add(self, j: int, c: np.ndarray) -> None:
        """Takes centre ``j`` of each image, ``c`` (images, 3), into account; centres come in rising order."""
        d, closer = self.d, self.closer
        for v, mine, out in zip(self.x, c.T, d):
            np.subtract(v, mine[:, None], out=out)
            np.multiply(out, out, out=out)
        d[0] += d[1]
        d[0] += d[2]
        np.less(d[0], self.least, out=closer)
        np.maximum(self.at, closer.view(np.int8) * np.int8(j), out=self.at)
        np.minimum(self.least, d[0], out=self.least)


def _first_centres(x: np.ndarray, k: int, draws: list[np.random.Generator]) -> tuple[np.ndarray, np.ndarray]:
    """k-means++: each further centre is drawn by its squared distance from those before. Also gives each pixel's nearest."""
    _, count, n = x.shape
    centres = np.empty((count, k, 3))
    nearest = _Nearest(x)
    apart, at = nearest.least, np.array([rng.integers(n) for rng in draws])
    for j in range(k):
        centres[:, j] = x[:, np.arange(count), at].T
        nearest.add(j, centres[:, j])
        if j < k - 1:
            total = apart.sum(axis=1)
            upto = np.cumsum(apart / np.where(total > 0, total, 1)[:, None], axis=1)
            upto /= np.where(total > 0, upto[:, -1], 1)[:, None]
            drawn = np.array([rng.random() if t > 0 else rng.integers(n) for rng, t in zip(draws, total)])
            at = np.where(total > 0, (upto <= drawn[:, None]).sum(axis=1), drawn).astype(int)
    return centres, nearest.at


def dominant_colors(pixels: np.ndarray, seed_texts: list[str], k: int = 5, sample: int = 1000, rounds: int = 50) -> np.ndarray:
    """(images, k, 3): k-means centres of a hash-seeded sample of each image's pixels, ordered by size then RGB.

    ``pixels`` is (images, pixels, 3). Images move their centres together until each has settled.
    """
    count, n, _ = pixels.shape
    if n <= 10:
        return np.full((count, k, 3), 128.0)
    draws = [np.random.default_rng(int(hashlib.md5(text.encode()).hexdigest()[:8], 16)) for text in seed_texts]
    x = np.empty((3, count, min(sample, n)))
    for i, rng in enumerate(draws):
        x[:, i] = pixels[i, rng.choice(n, size=min(sample, n), replace=False)].T
    c, at = _first_centres(x, k, draws)
    sizes, moving, y = np.empty((count, k), int), np.arange(count), x
    for _ in range(rounds):
        old = c[moving]
        group = (at + k * np.arange(len(old))[:, None]).ravel()
        sizes[moving] = held = np.bincount(group, minlength=k * len(old)).reshape(-1, k)
        sums = np.stack([np.bincount(group, v.ravel(), k * len(old)).reshape(-1, k) for v in y], axis=2)
        new = np.where(held[:, :, None] > 0, sums / np.maximum(held, 1)[:, :, None], old)
        far = ~np.isclose(new, old).all(axis=(1, 2))
        moving = moving[far]
        if not len(moving):
            break
        c[moving], y = new[far], np.ascontiguousarray(y[:, far])
        nearest = _Nearest(y)
        for j in range(k):
            nearest.add(j, c[moving, j])
        at = nearest.at
    else:
        sizes[moving] = (at[:, :, None] == np.arange(k)).sum(axis=1)
    order = np.lexsort((c[:, :, 2], c[:, :, 1], c[:, :, 0], -sizes), axis=1)
    return np.take_along_axis(c, order[:, :, None], axis=1)


def rgb_pixels(width: int, height: int, channels: int, data: bytes) -> np.ndarray:
    """Pixels as (height, width, 3), from one grey byte or blue, green, red and perhaps alpha each."""
    px = np.frombuffer(data, np.uint8).reshape(height, width, channels)
    return np.repeat(px, 3, axis=2) if channels == 1 else px[:, :, 2::-1]


def stacks(images: pd.DataFrame, pixels: int = 500_000) -> Iterator[tuple[list[str], np.ndarray]]:
    """Hashes and pixels (images, height, width, 3) of images of one size, about so many pixels at a time."""
    for (h, w, channels), same in images.groupby(["height", "width", "channels"]):
        step = max(1, pixels // (h * w))
        for i in range(0, len(same), step):
            part = same.iloc[i:i + step]
            yield part["image_hash"].tolist(), rgb_pixels(w, h * len(part), channels, b"".join(part["data"])).reshape(-1, h, w, 3)
