"""Style shares by week, and style medians, on made-up games."""

import hashlib
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from gamepulse.operators import styles

import png

SNAPSHOTS = ("game_id bigint, snapshot_time timestamp_ntz, playing int, visits bigint, favorites int, likes int, dislikes int, "
             "icon_data binary, thumbnail_data binary")


def test_style_shares_of_the_most_played_games(spark):
    dark, bright = png.encode(np.full((8, 8, 3), 10, np.uint8)), png.encode(np.random.default_rng(1).integers(0, 256, (8, 8, 3)))
    at = lambda day, hour=0: datetime(2025, 4, day, hour)
    row = lambda game, time, playing, icon: (game, time, playing, 1, 1, 1, 1, icon, None)
    rows = [row(1, at(29), 90, dark), row(1, at(30), 90, bright),  # the newest image counts
            row(2, at(29), 80, b"broken"), row(2, at(30), 80, None),
            row(3, at(29), 1, dark), row(3, at(30), 1, dark),  # beyond the limit
            row(4, at(29), 500, dark),  # one snapshot only
            row(5, at(29), 500, dark), row(5, at(30), 500, dark),  # not in the catalog
            row(3, at(24), 1, dark), row(3, at(20), 1, dark), row(3, at(17), 1, bright)]  # the week before starts after the 17th
    games = spark.createDataFrame([(i,) for i in range(1, 5)], "id bigint")
    faces = spark.createDataFrame([(hashlib.md5(dark).hexdigest(), n) for n in (None, 0, 0)], "image_hash string, face_count int")
    found = styles.style_share_trend(games, spark.createDataFrame(rows, SNAPSHOTS), faces, as_of="2025-05-01 00:00:00", limit=2)
    found = {(r.week_end.day, r.asset_type): (r.game_count, r.style_shares) for r in found.collect()}
    assert set(found) == {(1, "icon"), (24, "icon")}
    count, shares = found[1, "icon"]
    assert count == 2 and shares.pop("none") == 0.5 and list(shares.values()) == [0.5]
    assert found[24, "icon"][0] == 1 and list(found[24, "icon"][1]) != list(shares)


def test_style_medians_equal_the_plain_aggregate(spark):
    rng = np.random.default_rng(2)
    rows = [(t, s, i, 2.0, float(x), 0.5, "h", 1.0, 1.0, 0.1, False, 0.9) for t in ("icon", "thumbnail") for s, n in (("a", 1), ("b", 8), ("c", 301))
            for i, x in enumerate(rng.gamma(1, 100, n))]
    df = spark.createDataFrame(rows, "asset_type string, visual_style string, game_id int, performance_score double, avg_playing double, "
                               "like_ratio double, image_hash string, saturation_mean double, brightness_mean double, edge_density double, "
                               "has_faces boolean, confidence_score double")
    want = {tuple(r)[:2]: r.m for r in df.groupBy(*styles.STYLE_KEY).agg(F.bround(F.percentile("avg_playing", 0.5), 3).alias("m")).collect()}
    assert {(r.asset_type, r.visual_style): r.avg_playing_median for r in styles.style_performance(df).collect()} == pytest.approx(want)
