"""Vectorised connected components, edge hysteresis and text regions against plain breadth-first searches."""

from collections import deque

import numpy as np
import pytest

from gamepulse.functions import imaging as IM
from gamepulse.operators.assets import asset_table
from gamepulse.sources.images import decoded_images
from gamepulse.sources.tables import load


def bfs_labels(mask, eight):
    h, w = mask.shape
    labels = np.zeros((h, w), dtype=np.int32)
    steps = [(-1, 0), (1, 0), (0, -1), (0, 1)] + ([(-1, -1), (-1, 1), (1, -1), (1, 1)] if eight else [])
    n = 0
    for y0, x0 in zip(*np.nonzero(mask)):
        if labels[y0, x0]:
            continue
        n += 1
        labels[y0, x0] = n
        q = deque([(y0, x0)])
        while q:
            y, x = q.popleft()
            for dy, dx in steps:
                yy, xx = y + dy, x + dx
                if 0 <= yy < h and 0 <= xx < w and mask[yy, xx] and not labels[yy, xx]:
                    labels[yy, xx] = n
                    q.append((yy, xx))
    return labels, n


def same_partition(a, b):
    if not np.array_equal(a > 0, b > 0):
        return False
    pairs = set(zip(a[a > 0].tolist(), b[b > 0].tolist()))
    return len(pairs) == len({p[0] for p in pairs}) == len({p[1] for p in pairs})


def bfs_hysteresis(cand, strong):
    h, w = cand.shape
    edges = np.zeros_like(cand)
    q = deque(zip(*np.nonzero(strong)))
    for y, x in q:
        edges[y, x] = True
    while q:
        y, x = q.popleft()
        for dy in (-1, 0, 1):
            for dx in (-1, 0, 1):
                yy, xx = y + dy, x + dx
                if 0 <= yy < h and 0 <= xx < w and cand[yy, xx] and not edges[yy, xx]:
                    edges[yy, xx] = True
                    q.append((yy, xx))
    return edges


def bfs_text_regions(g, kernel=18, min_aspect=0.2, max_aspect=5.0, min_area=100.0):
    closed = IM._window_extreme(IM._window_extreme(g, kernel, np.max, -np.inf), kernel, np.min, np.inf)
    fg = closed > 0
    bg = ~fg
    border = np.zeros_like(bg)
    border[0, :] = border[-1, :] = True
    border[:, 0] = border[:, -1] = True
    bl, _ = bfs_labels(bg, eight=False)
    outside_labels = set(np.unique(bl[border & bg]).tolist()) - {0}
    outside = np.isin(bl, list(outside_labels)) if outside_labels else np.zeros_like(bg)
    labels, n = bfs_labels(~outside, eight=True)
    padded = np.pad(outside, 1, mode="constant", constant_values=True)
    touches = padded[:-2, 1:-1] | padded[2:, 1:-1] | padded[1:-1, :-2] | padded[1:-1, 2:]
    count = 0
    for lab in range(1, n + 1):
        ys, xs = np.nonzero(labels == lab)
        bw, bh = xs.max() - xs.min() + 1, ys.max() - ys.min() + 1
        area = len(ys) - int(touches[ys, xs].sum()) / 2.0 - 1.0
        if min_aspect < bw / bh < max_aspect and area > min_area:
            count += 1
    return count


def odd_masks():
    yield np.zeros((5, 7), dtype=bool)
    yield np.ones((5, 7), dtype=bool)
    yield np.ones((1, 9), dtype=bool)
    yield np.ones((9, 1), dtype=bool)
    yield np.eye(8, dtype=bool)
    yield np.fliplr(np.eye(8, dtype=bool))
    checker = (np.add.outer(np.arange(10), np.arange(10)) % 2).astype(bool)
    yield checker
    spiral = np.zeros((15, 15), dtype=bool)
    spiral[0, :] = spiral[:, 14] = spiral[14, :] = spiral[2:, 0] = True
    spiral[2, 0:13] = spiral[2:13, 12] = spiral[12, 2:13] = spiral[4:12, 2] = True
    yield spiral


@pytest.mark.parametrize("eight", [False, True])
def test_components_match_bfs_on_odd_shapes(eight):
    for mask in odd_masks():
        got, n = IM.components(mask, eight)
        want, m = bfs_labels(mask, eight)
        assert n == m
        assert same_partition(got, want)


@pytest.mark.parametrize("eight", [False, True])
@pytest.mark.parametrize("seed", range(25))
def test_components_match_bfs_on_random_masks(seed, eight):
    rng = np.random.default_rng(seed)
    h, w = (int(v) for v in rng.integers(1, 60, size=2))
    mask = rng.random((h, w)) < rng.uniform(0.05, 0.95)
    got, n = IM.components(mask, eight)
    want, m = bfs_labels(mask, eight)
    assert n == m
    assert same_partition(got, want)


@pytest.mark.parametrize("seed", range(10))
def test_text_regions_match_bfs_on_random_images(seed):
    rng = np.random.default_rng(100 + seed)
    h, w = (int(v) for v in rng.integers(20, 120, size=2))
    g = np.round(rng.random((h, w)) * 255) * (rng.random((h, w)) < 0.4)
    assert IM.text_regions(g) == bfs_text_regions(g)


@pytest.mark.parametrize("seed", range(25))
def test_hysteresis_matches_bfs(seed):
    rng = np.random.default_rng(200 + seed)
    h, w = (int(v) for v in rng.integers(1, 60, size=2))
    cand = rng.random((h, w)) < rng.uniform(0.1, 0.8)
    strong = cand & (rng.random((h, w)) < rng.uniform(0.0, 0.2))
    assert np.array_equal(IM.hysteresis(cand, strong), bfs_hysteresis(cand, strong))


def test_real_artwork_matches_bfs(spark, sf_small):
    images = decoded_images(asset_table(load(spark, sf_small, "snapshots"))).where("width > 0").collect()
    assert images
    for r in images:
        g = IM.grey(IM.rgb_pixels(r.width, r.height, r.channels, r.data))
        assert IM.text_regions(g) == bfs_text_regions(g)


def test_narrow_numbers_give_the_same_edges_and_regions():
    rng = np.random.default_rng(300)
    g = np.repeat(np.repeat(rng.integers(0, 256, (6, 20, 25)) * (rng.random((6, 20, 25)) < 0.3), 3, axis=1), 3, axis=2)
    assert np.array_equal(IM.text_regions(g.astype(np.uint8)), IM.text_regions(g.astype(float)))
    assert np.array_equal(IM.canny(g.astype(np.float32)), IM.canny(g.astype(float)))
