import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from gamepulse.operators import assets as A
from gamepulse.operators import changes as CH

import png

SNAP = ("game_id bigint, snapshot_time timestamp_ntz, playing int, visits bigint, favorites int, likes int, "
        "dislikes int, icon_data binary, thumbnail_data binary")


def solid(rgb, size=16):
    return png.encode(np.full((size, size, 3), rgb, dtype=np.uint8))


@pytest.mark.parametrize("rgb,art,visual", [
    ((0, 0, 0), "dark_minimal", "minimalist_clean"),
    ((255, 0, 0), "balanced_standard", "minimalist_clean"),
    ((255, 255, 0), "cartoon_simple", "minimalist_clean"),
    ((255, 255, 255), "realistic_simple", "minimalist_clean"),
])
def test_solid_images_golden(spark, rgb, art, visual):
    b = solid(rgb)
    df = spark.createDataFrame([(1, dt.datetime(2025, 4, 1), 1, 1, 1, 1, 1, b, None)], SNAP)
    (p,) = A.profiled_assets(df).collect()
    assert p.decoded and p.width == 16 and p.height == 16
    assert p.edge_density == 0 and p.texture_variance == 0 and p.central_focus == 0
    assert p.symmetry_score == 1 and p.color_diversity == pytest.approx(1 / 256)
    assert p.art_style == art and p.visual_style == visual


def test_corrupt_image_gets_defaults(spark):
    df = spark.createDataFrame([(1, dt.datetime(2025, 4, 1), 1, 1, 1, 1, 1, b"\x89PNG junk", None)], SNAP)
    (p,) = A.profiled_assets(df).collect()
    assert not p.decoded and p.art_style == "none" and p.visual_style == "none"
    assert p.red_mean == 128 and p.brightness_mean == 50 and p.confidence_score == 0
    assert p.aspect_ratio == 1.0 and p.width == 0


def test_change_impact_golden(spark):
    t = dt.datetime(2024, 3, 1)
    offs = {-30: 50, -7: 100, -3: 999, 0: 999, 8: 150, 31: 250}
    rows = [(1, t + dt.timedelta(days=d), p, 0, 0, 0, 0, None, None) for d, p in offs.items()]
    snaps = spark.createDataFrame(rows, SNAP)
    pend = spark.createDataFrame([(1, "icon", t)], "game_id bigint, change_type string, change_date timestamp_ntz")
    (r,) = CH.change_impact(pend, snaps, as_of="2024-06-01 00:00:00").collect()
    assert (r.players_before_7d, r.players_after_7d, r.players_before_30d, r.players_after_30d) == (100, 150, 50, 200)
    assert r.performance_impact == pytest.approx(1.25) and r.window_complete
    later = spark.createDataFrame([x for x in rows if x[1] <= t + dt.timedelta(days=1)], SNAP)
    (r2,) = CH.change_impact(pend, later, as_of="2024-06-01 00:00:00").collect()
    assert r2.performance_impact == pytest.approx(-1)
    early = spark.createDataFrame([x for x in rows if x[1] > t - dt.timedelta(days=7)], SNAP)
    (r3,) = CH.change_impact(pend, early, as_of="2024-06-01 00:00:00").collect()
    assert r3.performance_impact == 0


@pytest.mark.parametrize("bucket", ["hour", "day"])
def test_transitions_golden(spark, bucket):
    a, b = solid((1, 2, 3)), solid((9, 9, 9))
    base = dt.datetime(2025, 4, 1)
    icons = [a, a, b, a]
    rows = [(1, base + dt.timedelta(hours=5 * i), 1, 1, 1, 1, 1, x, None) for i, x in enumerate(icons)]
    snaps = spark.createDataFrame(rows, SNAP)
    got = CH.transitions(snaps, as_of="2025-05-01 00:00:00", bucket=bucket).orderBy("change_date").collect()
    assert len(got) == 3
    assert got[0].old_image_hash is None and got[1].old_image_hash == got[0].new_image_hash
    empty_log = spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in [
        ("game_id", "bigint"), ("change_date", "timestamp_ntz"), ("change_type", "string"),
        ("old_image_hash", "string"), ("new_image_hash", "string"), ("old_art_style", "string"),
        ("new_art_style", "string"), ("players_before_7d", "double"), ("players_after_7d", "double"),
        ("players_before_30d", "double"), ("players_after_30d", "double"), ("performance_impact", "double"),
        ("created_at", "timestamp_ntz")]))
    latest = CH.detect_asset_changes(snaps, empty_log, as_of="2025-05-01 00:00:00").collect()
    assert len(latest) == 1 and latest[0].old_image_hash is None


def test_merge_change_log_is_idempotent(spark, sf_mid):
    from gamepulse.sources.tables import Tables
    t = Tables(spark, sf_mid)
    log = t.artwork_changes
    det = CH.detect_asset_changes(t.snapshots, log)
    imp = CH.change_impact(CH.pending_changes(log), t.snapshots)
    once = CH.merge_change_log(log, det, imp).cache()
    twice = CH.merge_change_log(once, CH.detect_asset_changes(t.snapshots, once),
                                CH.change_impact(CH.pending_changes(log), t.snapshots))
    assert once.count() == twice.count()
    assert once.count() == log.distinct().count() + det.count()
