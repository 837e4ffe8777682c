"""The snapshot archive: images kept once, and reruns that change nothing."""

import hashlib
from datetime import datetime

from gamepulse.plans.archive import archive, missing_images

SCHEMA = ("game_id bigint, snapshot_time timestamp_ntz, playing int, visits bigint, favorites int, likes int, dislikes int, "
          "icon_data binary, thumbnail_data binary")


def test_rerun_and_later_days(spark, tmp_path):
    row = lambda game, day, icon, thumb: (game, datetime(2025, 3, day), 1, 2, 3, 4, 5, icon, thumb)
    first = [row(1, 1, b"a", None), row(1, 1, b"a", None), row(1, 1, b"b", b""), row(2, 2, b"a", b"broken")]
    later = [row(3, 3, b"a", b"new")]
    for rows in (first, first, later):
        history, images = archive(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "archive"))
    md5 = lambda b: None if b is None else hashlib.md5(b).hexdigest()
    kept = sorted((r.game_id, r.snapshot_time.day, r.icon_hash, r.thumbnail_hash or "") for r in history.read().collect())
    assert kept == sorted({(r[0], r[1].day, md5(r[7]), md5(r[8]) or "") for r in first + later})
    assert sorted((r.image_hash, bytes(r.content)) for r in images.read().collect()) == sorted(
        (md5(b), b) for b in (b"a", b"b", b"", b"broken", b"new"))
    assert missing_images(history.read(), images.read()).isEmpty()
    assert missing_images(history.read(), images.read().where("content <> x'61'")).count() == 1
