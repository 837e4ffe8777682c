"""Image measures from rows of pixels, against plain NumPy on small images."""

import colorsys
import hashlib

import numpy as np
import pytest

from gamepulse.functions import imaging
from gamepulse.operators import pixels
from gamepulse.sources.images import NO_IMAGE, decoded_images, read_png, unfiltered

import png


def plain(a):
    """The measures of an (h, w, 3) image, written out."""
    h, w, _ = a.shape
    px = a.reshape(-1, 3)
    g = np.round(0.299 * a[:, :, 0] + 0.587 * a[:, :, 1] + 0.114 * a[:, :, 2])
    mirror = lambda v, n: 0 if n == 1 else -v if v < 0 else 2 * (n - 1) - v if v >= n else v
    lap = [g[mirror(y - 1, h), x] + g[mirror(y + 1, h), x] + g[y, mirror(x - 1, w)] + g[y, mirror(x + 1, w)] - 4 * g[y, x]
           for y in range(h) for x in range(w)]
    centre = g[h // 2 - h // 4:h // 2 + h // 4, w // 2 - w // 4:w // 2 + w // 4]
    apart = [abs(g[y, x] - g[y, w - 1 - x]) for y in range(h) for x in range(w // 2)]
    out = dict(zip(("red_mean", "green_mean", "blue_mean"), px.mean(axis=0)))
    out |= dict(zip(("red_std", "green_std", "blue_std"), px.std(axis=0)))
    out |= {"rgb_brightness": px.mean(), "rgb_contrast": px.std(axis=0).mean(), "color_diversity": len({*map(tuple, px)}) / len(px),
            "brightness_grey": g.mean(), "contrast_grey": g.std(), "texture_variance": np.var(lap),
            "central_focus": centre.var() / g.var() if centre.size and g.var() else 0.0,
            "symmetry_score": 1 - np.mean(apart) / 255 if apart else 0.0}
    for prefix, stride in (("", 3), ("model_", 5)):
        hue, s, v = np.array([colorsys.rgb_to_hsv(*(p / 255)) for p in px[::stride]]).T * [[360], [100], [100]]
        out |= {f"{prefix}hue_mean": hue.mean(), f"{prefix}saturation_mean": s.mean(), f"{prefix}brightness_mean": v.mean(),
                f"{prefix}color_variance": s.var()}
        if not prefix:
            out |= {"hue_std": hue.std(), "saturation_std": s.std(), "brightness_std": v.std()}
    return out


def table(spark, contents):
    return spark.createDataFrame([(hashlib.md5(c).hexdigest(), bytearray(c)) for c in contents], "image_hash string, content binary")


def test_measures_equal_plain_ones(spark):
    rng = np.random.default_rng(4)
    shapes = [(1, 1), (1, 7), (6, 1), (2, 2), (3, 5), (9, 4), (16, 16)]
    images = [rng.integers(0, 256, (*s, 3)) for s in shapes] + [np.full((5, 5, 3), 77), rng.integers(0, 2, (8, 9, 3)) * 255]
    want = {hashlib.md5(png.encode(a)).hexdigest(): (a, plain(a)) for a in images}
    decoded = decoded_images(table(spark, map(png.encode, images)))
    found = pixels.pixel_measures(decoded, trend_stride=3, model_stride=5).collect()
    assert {r.image_hash for r in found} == set(want)
    for r in found:
        a, measures = want[r.image_hash]
        assert set(measures) == set(pixels.DEFAULTS)
        assert {c: r[c] for c in measures} == pytest.approx(measures, abs=1e-9), a.shape
    sizes = {r.image_hash: (r.height, r.width, r.total_pixels, r.aspect_ratio) for r in pixels.geometry(decoded).collect()}
    assert sizes == {k: (*a.shape[:2], a.shape[0] * a.shape[1], a.shape[1] / a.shape[0]) for k, (a, _) in want.items()}


def test_other_depths_and_bytes_that_are_no_image(spark):
    colours = np.random.default_rng(5).integers(0, 256, (4, 6, 3))
    deep, grey = png.encode(colours * 257, bits=16), png.encode(colours[:, :, 0])
    broken = [b"no image", png.encode(colours)[:60]]
    decoded = decoded_images(table(spark, [deep, grey, *broken]))
    found = {r.image_hash: r.red_mean for r in pixels.pixel_measures(decoded).collect()}
    name = lambda c: hashlib.md5(c).hexdigest()
    assert found == pytest.approx({name(deep): colours[:, :, 0].mean(), name(grey): colours[:, :, 0].mean()})
    sizes = {r.image_hash: (r.decoded, r.width, r.file_size) for r in pixels.geometry(decoded).collect()}
    assert [sizes[name(c)] for c in broken] == [(False, 0, len(c)) for c in broken]


def test_row_filters_and_formats(spark):
    """Filtered rows, as image editors write them, decode to the same pixels, and plain PNGs need no file of their own."""
    rng = np.random.default_rng(6)
    for channels in (3, 4):
        image = rng.integers(0, 256, (11, 7, channels)).astype(int)
        known = np.pad(image, [(1, 0), (1, 0), (0, 0)])
        left, up, corner = known[1:, :-1], known[:-1, 1:], known[:-1, :-1]
        near = np.array([abs(up - corner), abs(left - corner), abs(left + up - 2 * corner)]).argmin(axis=0)
        guesses = [0 * image, left, up, (left + up) // 2, np.choose(near, [left, up, corner])]
        kinds = np.arange(11) % 5
        rows = np.array([image[y] - guesses[k][y] for y, k in enumerate(kinds)]) & 255
        assert (unfiltered(kinds.astype(np.uint8), rows.astype(np.uint8)) == image).all()
    plain, grey = rng.integers(0, 256, (3, 5, 3)), rng.integers(0, 256, (3, 5))
    assert read_png(png.encode(plain)) == (5, 3, 3, plain[:, :, ::-1].astype(np.uint8).tobytes())
    assert read_png(png.encode(grey)) is None  # left to Spark's image source
    assert read_png(b"no image") == read_png(png.encode(plain)[:60]) == NO_IMAGE


def test_images_of_one_size_are_measured_as_if_alone():
    """Stacked images keep their own edges, regions and colours."""
    rng = np.random.default_rng(7)
    rgb = rng.integers(0, 256, (6, 30, 40, 3)) * (rng.random((6, 30, 40, 1)) < 0.1)
    names, grey = [f"image {i}" for i in range(6)], imaging.grey(rgb)
    colours = imaging.dominant_colors(rgb.reshape(6, -1, 3), names)
    for i in range(6):
        assert (imaging.canny(grey)[i] == imaging.canny(grey[i])).all()
        assert imaging.text_regions(grey)[i] == imaging.text_regions(grey[i])
        assert (imaging.dominant_colors(rgb[i].reshape(1, -1, 3), names[i:i + 1])[0] == colours[i]).all()


def test_no_images(spark):
    decoded = decoded_images(table(spark, []))
    assert pixels.geometry(decoded).collect() == pixels.pixel_measures(decoded).collect() == []


def test_lines_are_few_rows_with_exact_sums(spark):
    images = [np.full((7, 90, 3), 201), np.random.default_rng(8).integers(0, 256, (5, 30, 3))]
    decoded = decoded_images(table(spark, map(png.encode, images)))
    assert pixels.lines(decoded).count() == 7 + 5
    flat = pixels.pixel_measures(decoded).where("color_diversity < 0.1").first()
    assert (flat.red_std, flat.contrast_grey, flat.texture_variance, flat.central_focus) == (0, 0, 0, 0)
