import time

import pytest
from pyspark.sql import functions as F

from gamepulse.operators import keywords as K
from gamepulse.operators.textmatch import substring_matches


def _cohort(spark):
    rows = [(1, "war tycoon", 300.0, True), (2, "daily reward", 200.0, True),
            (3, "star wars", 100.0, False), (4, "calm farm", 0.0, False)]
    return spark.createDataFrame(rows, "game_id bigint, text string, avg_playing double, successful boolean")


def test_seed_keywords_golden(spark):
    got = {r.keyword for r in K.seed_keywords(_cohort(spark)).collect()}
    assert got == {"war", "tycoon", "reward", "wars"}


def test_keyword_lift_golden(spark):
    c = _cohort(spark)
    got = {r.keyword: r for r in K.keyword_lift(c, K.seed_keywords(c)).collect()}
    assert set(got) == {"war"}
    assert got["war"].popularity_score == pytest.approx(0.75)
    assert got["war"].success_correlation == pytest.approx(1.333333, abs=1e-6)
    assert got["war"].game_count == 3


def test_bigrams_stay_within_a_game(spark):
    got = {r.keyword for r in K.bigram_keywords(_cohort(spark)).collect()}
    assert got == {"war tycoon", "daily reward"}


def test_substring_matches_equals_brute_force(spark):
    texts = ["reward", "a", "ab", "xyzzy war", "", "café au lait", "🔥 fire 🔥", "aaa aaa"]
    terms = ["war", "a", "ab", "zz", "café", "🔥", "fire 🔥", "aaaa", "aa a", "nope", "ar"]
    t = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    k = spark.createDataFrame([(x,) for x in terms], "term string")
    got = {(r.id, r.term) for r in substring_matches(t, k).collect()}
    want = {(i, w) for i, s in enumerate(texts) for w in terms if w in s}
    assert got == want


def test_substring_matches_in_a_very_long_text(spark):
    """The work grows with the text's length, not with its square, which takes minutes here."""
    text = spark.range(1).select("id", F.concat(F.repeat(F.lit("ab🔥 "), 100_000), F.lit("war")).alias("text"))
    terms = spark.createDataFrame([(x,) for x in ("war", "ba", "🔥 a", "w")], "term string")
    start = time.monotonic()
    assert {r.term for r in substring_matches(text, terms).collect()} == {"war", "🔥 a", "w"}
    assert time.monotonic() - start < 30


def test_upsert_keywords_keeps_first_seen(spark):
    stored = spark.createDataFrame(
        [("war", "2025-01-01 00:00:00", 0.1, 1.0, 5, "2025-01-02 00:00:00"),
         ("old", "2025-01-01 00:00:00", 0.2, 2.0, 7, "2025-01-03 00:00:00")],
        "keyword string, first_seen string, popularity_score double, success_correlation double, "
        "game_count int, last_updated string",
    ).select("keyword", F.to_timestamp_ntz("first_seen").alias("first_seen"), "popularity_score",
             "success_correlation", "game_count", F.to_timestamp_ntz("last_updated").alias("last_updated"))
    fresh = spark.createDataFrame([("war", 0.75, 1.5, 3), ("new", 0.5, 1.1, 4)],
                                  "keyword string, popularity_score double, success_correlation double, game_count int")
    out = {r.keyword: r for r in K.upsert_keywords(stored, fresh, as_of="2025-05-01 00:00:00").collect()}
    assert str(out["war"].first_seen) == "2025-01-01 00:00:00" and out["war"].game_count == 3
    assert str(out["war"].last_updated) == "2025-05-01 00:00:00"
    assert str(out["new"].first_seen) == "2025-05-01 00:00:00"
    assert out["old"].game_count == 7 and str(out["old"].last_updated) == "2025-01-03 00:00:00"
    again = K.upsert_keywords(K.upsert_keywords(stored, fresh, as_of="2025-05-01 00:00:00"), fresh,
                              as_of="2025-05-01 00:00:00")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.values()))


def test_lift_by_week_beside_the_week_before(spark):
    """Made-up games over two full weeks and a gap: the racing games gain players, the others stay."""
    from datetime import datetime, timedelta

    from gamepulse.plans.keywords import lift_by_week

    end = datetime(2025, 5, 1)
    games = [(i, "Street racing" if i < 4 else "Cosy farm", None) for i in range(8)]
    players = {0: lambda i: 30 if i < 4 else 10, 1: lambda i: 10, 3: lambda i: 20 if i < 4 else 10}  # by weeks ago
    rows = [(i, end - timedelta(days=7 * w, hours=h), f(i), 1, 1, 1, 1) for w, f in players.items() for i in range(8) for h in range(5)]
    rows.append((0, end - timedelta(days=28), 500, 1, 1, 1, 1))  # belongs to the week that ends then, alone
    found = lift_by_week(spark.createDataFrame(games, "id bigint, name string, description string"),
                         spark.createDataFrame(rows, "game_id bigint, snapshot_time timestamp_ntz, playing int, visits bigint, "
                                               "favorites int, likes int, dislikes int"))
    racing = {(end - r.week_end).days: tuple(r)[2:] for r in found.where("keyword = 'racing'").collect()}
    assert racing == {0: (4, 0.5, 1.5, 1.0), 7: (4, 0.5, 1.0, None), 21: (4, 0.5, pytest.approx(4 / 3), None)}
