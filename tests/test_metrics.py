import datetime as dt

import pytest

from gamepulse.operators.catalog import creator_scoreboard
from gamepulse.operators.series import series_features

SCHEMA = ("game_id bigint, snapshot_time timestamp_ntz, playing int, visits bigint, favorites int, "
          "likes int, dislikes int")
SERIES = [
    (1, dt.datetime(2024, 1, 11), 10, 100, 1, 0, 0),
    (1, dt.datetime(2024, 1, 23), 20, 200, 2, 8, 2),
    (1, dt.datetime(2024, 1, 23, 0, 0, 1), 30, 300, 3, 15, 5),  # one second short of 8 days: recent
    (1, dt.datetime(2024, 1, 27), 50, 400, 4, 27, 3),
    (1, dt.datetime(2024, 1, 30), 90, 500, 5, 20, 20),
]


def _series(spark, rows, bucket="hour"):
    df = spark.createDataFrame(rows, SCHEMA)
    return series_features(df, as_of="2024-01-31 00:00:00", bucket=bucket).collect()


@pytest.mark.parametrize("bucket", ["hour", "day", "month"])
def test_series_golden_case(spark, bucket):
    (r,) = _series(spark, SERIES, bucket)
    assert r.playing_growth == pytest.approx(3.777778, abs=1e-6)
    assert r.playing_volatility == pytest.approx(0.790569, abs=1e-6)
    assert r.playing_consistency == pytest.approx(0.209431, abs=1e-6)
    assert r.playing_trend == pytest.approx(19)
    assert r.playing_acceleration == pytest.approx(5)
    assert r.recent_peak == 90
    assert r.like_ratio == pytest.approx(0.7375)
    assert r.engagement_rate == pytest.approx(0.054333, abs=1e-6)
    assert r.engagement_trend == pytest.approx(10)


def test_series_small_counts(spark):
    (one,) = _series(spark, SERIES[:1])
    assert one.playing_growth == 1.0 and one.like_ratio == 0.5 and one.playing_trend == 0.0
    (two,) = _series(spark, SERIES[:2])
    assert two.playing_trend == 0.0
    (four,) = _series(spark, SERIES[:4])
    assert four.playing_acceleration == 0.0 and four.playing_trend != 0.0


def test_creator_scoreboard(spark):
    listed = spark.createDataFrame([(1, 10), (1, 10), (1, 11), (1, 12), (2, 10), (3, 99)], "creator_id bigint, game_id bigint")
    leaders = spark.createDataFrame([(10, 5.0), (11, 5.0), (12, 1.5), (50, 9.0)], "game_id bigint, avg_playing double")
    labels = spark.createDataFrame([(10, True), (11, False), (99, True)], "game_id bigint, is_successful boolean")
    found = {tuple(r) for r in creator_scoreboard(listed, leaders, labels).collect()}
    assert found == {(1, 3, 3, 1, 11.5, 10), (2, 1, 1, 1, 5.0, 10), (3, 1, 0, 1, 0.0, None)}
