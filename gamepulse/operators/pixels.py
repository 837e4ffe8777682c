"""Colour, texture and composition of images, computed from their lines of pixels.

Every line becomes a row with the sums of its pixels' colours, of how much they differ from their neighbours and of how much
from their mirror images, and Spark aggregates the lines by image before anything is shuffled. Hue, saturation and value are
measured on some pixels only, which become rows of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.functions import imaging

# What an image that can't be decoded gets.
DEFAULTS = {
    "red_mean": 128.0, "green_mean": 128.0, "blue_mean": 128.0, "red_std": 0.0, "green_std": 0.0, "blue_std": 0.0,
    "rgb_brightness": 128.0, "rgb_contrast": 0.0, "hue_mean": 0.0, "saturation_mean": 0.0, "brightness_mean": 50.0,
    "hue_std": 0.0, "saturation_std": 0.0, "brightness_std": 0.0, "color_variance": 0.0, "model_hue_mean": 0.0,
    "model_saturation_mean": 0.0, "model_brightness_mean": 50.0, "model_color_variance": 0.0, "color_diversity": 0.0,
    "brightness_grey": 128.0, "contrast_grey": 0.0, "texture_variance": 0.0, "central_focus": 0.0, "symmetry_score": 0.0,
}


def geometry(images: DataFrame) -> DataFrame:
    """Size of each decoded image; 0 with aspect ratio 1 for bytes that are no image."""
    ok = F.col("width") > 0
    w, h = (F.when(ok, F.col(c)).otherwise(0) for c in ("width", "height"))
    return images.select("image_hash", ok.alias("decoded"), w.alias("width"), h.alias("height"),
                         F.when(ok, F.col("width") / F.col("height")).otherwise(1.0).alias("aspect_ratio"),
                         (w.cast("long") * h).alias("total_pixels"), "file_size")


def _channels(colour: Column) -> tuple[Column, Column, Column]:
    """Red, green and blue of a colour packed as blue, green, red."""
    return colour.bitwiseAND(255), F.shiftright(colour, 8).bitwiseAND(255), F.shiftright(colour, 16)


def _rows_of(images: DataFrame, columns: Callable[[np.ndarray], dict[str, np.ndarray]], schema: str) -> DataFrame:
    """``image_hash`` and ``columns`` of each decodable image: arrays (images, rows) made from a stack (images, height, width, 3)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, rgb in imaging.stacks(batch.to_pandas(), 100_000):
                found = columns(rgb)
                of_image = pa.array(np.repeat(np.arange(len(names)), next(iter(found.values())).shape[1]))
                yield pa.RecordBatch.from_arrays([pa.array(names).take(of_image), *(pa.array(v.ravel()) for v in found.values())],
                                                 ["image_hash", *found])

    return images.where("width > 0").select("image_hash", "width", "height", "channels", "data").mapInArrow(
        run, f"image_hash string, {schema}")


SUMMED = "red", "green", "blue", "grey", "around", "inner"


def lines(images: DataFrame) -> DataFrame:
    """One row a line of pixels of each decodable image: ``y``, the image's size and ``n_colours``, ``apart`` (the sum of the
    grey levels' distances from those across the vertical axis), and the sum and the sum of squares of each of ``SUMMED``.

    ``around`` is the difference between the four neighbours' grey levels, mirrored at the border, and four times the pixel's
    own. ``inner`` is the grey level of the pixels in the middle half of the line.
    """

    def run(rgb: np.ndarray) -> dict[str, np.ndarray]:
        n, h, w, _ = rgb.shape
        red, green, blue = np.moveaxis(rgb, 3, 0).astype(np.int64)
        colours = np.sort((red | green << 8 | blue << 16).astype(np.int32).reshape(n, -1), axis=1)
        n_colours = 1 + (np.diff(colours, axis=1) != 0).sum(axis=1)
        grey = imaging.grey(rgb).astype(np.int64)
        p = np.pad(grey, [(0, 0), (1, 1), (1, 1)], mode="reflect")
        around = p[:, :-2, 1:-1] + p[:, 2:, 1:-1] + p[:, 1:-1, :-2] + p[:, 1:-1, 2:] - 4 * grey
        inner = grey[:, :, w // 2 - w // 4:w // 2 + w // 4]
        whole = {"y": np.arange(h), "width": w, "height": h, "n_colours": n_colours[:, None]}
        found = {name: np.broadcast_to(v, (n, h)) for name, v in whole.items()}
        found["apart"] = abs(grey - grey[:, :, ::-1])[:, :, :w // 2].sum(axis=2)
        for name, v in zip(SUMMED, (red, green, blue, grey, around, inner)):
            found |= {name: v.sum(axis=2), f"{name}_squares": np.einsum("nyx,nyx->ny", v, v)}
        return {name: v.astype(np.int64) for name, v in found.items()}

    sums = [c for name in SUMMED for c in (name, f"{name}_squares")]
    return _rows_of(images, run, ", ".join(f"{c} long" for c in ["y", "width", "height", "n_colours", "apart", *sums]))


def sampled_pixels(images: DataFrame, *strides: int) -> DataFrame:
    """``i`` (its place, row by row) and ``colour`` of each pixel whose place is a multiple of one of ``strides``."""

    def run(rgb: np.ndarray) -> dict[str, np.ndarray]:
        n, h, w, _ = rgb.shape
        i = np.unique(np.concatenate([np.arange(0, h * w, s) for s in strides])).astype(np.int32)
        colour = rgb.reshape(n, -1, 3)[:, i].astype(np.int32) @ np.array([1, 1 << 8, 1 << 16], np.int32)
        return {"i": np.broadcast_to(i, colour.shape), "colour": colour}

    return _rows_of(images, run, "i int, colour int")


def _hsv(colour: Column) -> tuple[Column, Column, Column]:
    """Hue in degrees, saturation and value in percent."""
    r, g, b = (c / 255 for c in _channels(colour))
    top = F.greatest(r, g, b)
    spread = top - F.least(r, g, b)
    sixth = F.when(r == top, (g - b) / spread).when(g == top, 2 + (b - r) / spread).otherwise(4 + (r - g) / spread)
    return (F.when(spread > 0, F.pmod(sixth / 6, F.lit(1.0)) * 360).otherwise(0.0),
            F.when(top > 0, spread / top * 100).otherwise(0.0), top * 100)


def _variance(n: Column, total: Column, squares: Column) -> Column:
    """Population variance of ``n`` whole numbers from their sum and sum of squares; exact, so that equal numbers give 0."""
    n, total, squares = (c.cast("decimal(19,0)") for c in (n, total, squares))
    return F.when(n > 0, (n * squares - total * total).cast("double") / n.cast("double") / n.cast("double"))


def pixel_measures(images: DataFrame, *, trend_stride: int = 50, model_stride: int = 100) -> DataFrame:
    """The measures in ``DEFAULTS`` of each decodable image.

    Hue, saturation and value come from every ``trend_stride``-th pixel, those named ``model_`` from every
    ``model_stride``-th.
    """
    y, w, h = (F.col(c) for c in ("y", "width", "height"))
    half, quarter = F.floor(h / 2), F.floor(h / 4)
    central = (y >= half - quarter) & (y < half + quarter)
    sums = {c: F.sum(F.when(central, F.col(c)).otherwise(0) if name == "inner" else c)
            for name in SUMMED for c in (name, f"{name}_squares")}
    found = lines(images).groupBy("image_hash").agg(
        *(F.first(c).alias(c) for c in ("width", "height", "n_colours")), F.sum("apart").alias("apart"),
        *(c.alias(name) for name, c in sums.items()))
    n = w * h
    variance = {name: _variance(4 * F.floor(w / 4) * quarter if name == "inner" else n, F.col(name), F.col(f"{name}_squares"))
                for name in SUMMED}
    measures = {f"{c}_mean": F.col(c) / n for c in ("red", "green", "blue")}
    measures |= {f"{c}_std": F.sqrt(variance[c]) for c in ("red", "green", "blue")}
    measures |= {
        "rgb_brightness": (F.col("red") / n + F.col("green") / n + F.col("blue") / n) / 3,
        "rgb_contrast": sum(F.sqrt(variance[c]) for c in ("red", "green", "blue")) / 3,
        "color_diversity": F.col("n_colours") / n,
        "brightness_grey": F.col("grey") / n, "contrast_grey": F.sqrt(variance["grey"]),
        "texture_variance": variance["around"],
        "central_focus": F.when(variance["grey"] > 0, F.coalesce(variance["inner"], F.lit(0.0)) / variance["grey"]).otherwise(0.0),
        "symmetry_score": F.when(w > 1, 1 - F.col("apart") / (F.floor(w / 2) * h) / 255).otherwise(0.0),
    }
    found = found.select("image_hash", *(c.alias(name) for name, c in measures.items()))

    aggregates = {}
    for prefix, stride in (("", trend_stride), ("model_", model_stride)):
        hue, saturation, value = (F.when(F.col("i") % stride == 0, F.col(c)) for c in ("hue", "saturation", "value"))
        aggregates |= {f"{prefix}hue_mean": F.avg(hue), f"{prefix}saturation_mean": F.avg(saturation),
                       f"{prefix}brightness_mean": F.avg(value), f"{prefix}color_variance": F.var_pop(saturation)}
        if not prefix:
            aggregates |= {"hue_std": F.stddev_pop(hue), "saturation_std": F.stddev_pop(saturation), "brightness_std": F.stddev_pop(value)}
    hsv = sampled_pixels(images, trend_stride, model_stride).select(
        "image_hash", "i", *(c.alias(name) for name, c in zip(("hue", "saturation", "value"), _hsv(F.col("colour")))))
    return found.join(hsv.groupBy("image_hash").agg(*(c.alias(name) for name, c in aggregates.items())), "image_hash")
