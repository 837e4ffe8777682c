"""Response parsing and ingest, checked against a plain-Python reading of the rules."""

import datetime as dt
import json
import os
import re

import pytest

from gamepulse.operators import ingest as I
from gamepulse.sources import responses as R

T0 = dt.datetime(2025, 3, 1)


def _id(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if v > 0 else None
    if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
        n = int(v)
        return n if 0 < n < 2 ** 63 else None
    return None


def _num(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
        return int(v)
    return None


def _counter(item, key):
    if key not in item:
        return 0
    v = item[key]
    if v is None:
        return None
    if isinstance(v, bool):
        return 0
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v.strip()):
        return int(v.strip())
    return 0


def _items(body, top=False):
    try:
        doc = json.loads(body)
    except (ValueError, TypeError):
        return []
    arr = doc if top else (doc.get("data") if isinstance(doc, dict) else None)
    if not isinstance(arr, list):
        return []
    return [(i, x) for i, x in enumerate(arr) if isinstance(x, dict)]


def brute_listings(rows):
    out = []
    for r in rows:
        if r["feed"] not in ("creator_games", "group_games") or r["page"] is None or r["page"] > 100:
            continue
        for _, it in _items(r["body"]):
            raw = it.get("id")
            gid = _id(raw)
            if r["feed"] == "group_games" and (raw is None or raw == "" or _num(raw) == 0):
                gid = _id(it.get("universeId"))
            if gid is None:
                continue
            name = it.get("name")
            desc = it.get("description")
            out.append((r["run_id"], r["feed"], r["owner_id"], r["page"], gid,
                        "" if name is None else str(name) if not isinstance(name, str) else name,
                        "" if desc is None else str(desc) if not isinstance(desc, str) else desc))
    return sorted(out, key=repr)


def brute_latest(rows, feed, fn):
    best = {}
    for r in rows:
        if r["feed"] != feed:
            continue
        for pos, it in _items(r["body"]):
            got = fn(it)
            if got is None:
                continue
            gid, val = got
            key = (r["run_id"], gid)
            order = (r["fetched_at"], r["page"] if r["page"] is not None else -1, pos)
            if key not in best or order > best[key][0]:
                best[key] = (order, val)
    return sorted(((k[0], k[1], *v[1]) for k, v in best.items()), key=repr)


def details_fn(it):
    u = it.get("universeId")
    gid = _id(it.get("id")) if (u is None or _num(u) == 0) else _id(u)
    if gid is None:
        return None
    name = it.get("name")
    return gid, (_counter(it, "rootPlaceId"), "" if name is None else name if isinstance(name, str) else str(name),
                 _counter(it, "playing"), _counter(it, "visits"), _counter(it, "favoritedCount"))


def thumb_fn(it):
    gid = _id(it.get("universeId"))
    th = it.get("thumbnails")
    if gid is None or not isinstance(th, list) or not th or not isinstance(th[0], dict):
        return None
    f = th[0]
    url = f.get("imageUrl")
    if f.get("state") == "Completed" and isinstance(url, str) and url:
        return gid, (url,)
    return None


def icon_fn(it):
    gid = _id(it.get("targetId"))
    url = it.get("imageUrl")
    return (gid, (url,)) if gid is not None and isinstance(url, str) and url else None


# Made-up landed pages with the damage seen in practice: bad JSON, missing
# data, non-object items, odd ids, null and missing counters, pending thumbnails.
DIRTY = [
    ("r1", T0, "creator_games", 7, 1, '{"data": [{"id": 11, "name": "A"}, {"id": "12", "name": null}, 5, '
                                      '{"id": -1}, {"id": "x1"}, {"id": 0, "universeId": 99}, {"name": "no id"}]}'),
    ("r1", T0, "group_games", 70, 1, '{"data": [{"id": 0, "universeId": 21, "description": "g"}, '
                                     '{"id": "", "universeId": "22"}, {"universeId": 23}, {"id": 11}]}'),
    ("r1", T0, "group_games", 70, 101, '{"data": [{"id": 31}]}'),
    ("r1", T0, "creator_games", 7, 2, '{"data": {"id": 40}}'),
    ("r1", T0, "creator_games", 7, 3, '{"data": [{"id": 41}'),
    ("r1", T0, "details", None, 1, '{"data": [{"universeId": 11, "id": 11, "playing": 5, "visits": "17", '
                                   '"rootPlaceId": 1011}, {"id": 12, "universeId": 0, "playing": null, "visits": 3}, '
                                   '{"universeId": "13", "playing": 1.5, "favoritedCount": "x"}, "junk"]}'),
    ("r1", T0 + dt.timedelta(seconds=1), "details", None, 2, '{"data": [{"id": 11, "playing": 6}]}'),
    ("r1", T0, "thumbnails", None, 1, '{"data": [{"universeId": 11, "thumbnails": [{"state": "Pending", '
                                      '"imageUrl": ""}, {"state": "Completed", "imageUrl": "u2"}]}, '
                                      '{"universeId": 12, "thumbnails": [{"state": "Completed", "imageUrl": "u12"}]}, '
                                      '{"universeId": 13, "thumbnails": []}]}'),
    ("r1", T0, "icons", None, 1, '{"data": [{"targetId": 11, "imageUrl": "i11"}, {"targetId": 12, "imageUrl": ""}]}'),
    ("r1", T0, "votes", None, 1, '{"data": [{"id": 11, "upVotes": 3}, {"id": 12, "upVotes": null, "downVotes": 2}]}'),
    ("r1", T0, "memberships", 7, 1, '{"data": [{"group": {"id": 70}}, {"group": {}}, {"group": {"id": "x"}}]}'),
    ("r1", T0 + dt.timedelta(seconds=5), "complete", None, None, '{"games": 3}'),
]
SCHEMA = "run_id string, fetched_at timestamp_ntz, feed string, owner_id bigint, page int, body string"


@pytest.fixture(scope="module")
def dirty(spark):
    return spark.createDataFrame(DIRTY, SCHEMA)


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _check(spark_df, expected, cols):
    got = sorted((tuple(r[c] for c in cols) for r in spark_df.collect()), key=repr)
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd", None])
def test_parsers_match_brute_force(spark, data_root, dirty, folder):
    df = dirty if folder is None else spark.read.parquet(os.path.join(data_root, folder, "responses.parquet"))
    rows = _rows(df)
    _check(R.parse_listings(df), brute_listings(rows),
           ["run_id", "feed", "owner_id", "page", "game_id", "name", "description"])
    _check(R.parse_details(df), brute_latest(rows, "details", details_fn),
           ["run_id", "game_id", "root_place_id", "name", "playing", "visits", "favorites"])
    _check(R.parse_thumbnail_urls(df), brute_latest(rows, "thumbnails", thumb_fn), ["run_id", "game_id", "thumbnail_url"])
    _check(R.parse_icon_urls(df), brute_latest(rows, "icons", icon_fn), ["run_id", "game_id", "icon_url"])


def test_dirty_cases(spark, dirty):
    ids = {r.game_id for r in R.parse_listings(dirty).collect()}
    assert ids == {11, 12, 21, 22, 23}
    det = {r.game_id: r for r in R.parse_details(dirty).collect()}
    assert det[11].playing == 6 and det[12].playing is None and det[13].playing == 0 and det[13].favorites == 0
    assert {r.game_id for r in R.parse_thumbnail_urls(dirty).collect()} == {12}
    v = {r.game_id: (r.up_votes, r.down_votes) for r in R.parse_votes(dirty).collect()}
    assert v == {11: (3, 0), 12: (0, 2)}
    assert [(r.creator_id, r.group_id) for r in R.parse_memberships(dirty).collect()] == [(7, 70)]
    bad = {r.reason for r in R.unparsable_pages(dirty).collect()}
    assert bad == {"invalid_json", "no_data_array"}


def test_catalog_and_assembly(spark, dirty):
    cat = I.creator_catalog(dirty).collect()
    assert {(r.source, r.game_id) for r in cat} == {("creator", 11), ("creator", 12), ("group", 21),
                                                    ("group", 22), ("group", 23), ("group", 11)}
    files = spark.createDataFrame([("i11", T0, 3, b"abc")], "url string, fetched_at timestamp_ntz, length bigint, "
                                                             "content binary")
    parts = I.run_inputs(dirty, files)
    snap = {r.game_id: r for r in parts["assembled"].collect()}
    assert snap[11].icon_data == b"abc" and snap[11].likes == 3 and not snap[11].rejected
    assert snap[12].rejected


def test_ingest_runs_replay_changes_nothing(spark, sf_mid, tmp_path):
    from gamepulse.plans.ingest import IngestJob
    job = IngestJob(spark, sf_mid, str(tmp_path / "wh"))
    first = job.run(job.tables.responses).collect()
    games1 = sorted(map(tuple, job.games().collect()))
    snaps1 = job.snapshots().count()
    again = job.run(job.tables.responses).collect()
    assert first and not again
    assert sorted(map(tuple, job.games().collect())) == games1 and job.snapshots().count() == snaps1
    appended = sum(r.snapshots_appended for r in first)
    assert snaps1 == job.tables.snapshots.count() + appended


def test_a_run_stopped_before_its_log_counts_and_stores_the_same_again(spark, tmp_path, monkeypatch):
    """Two made-up runs; the job stops after it stored the second one's snapshots, before it logged the run."""
    at = lambda m: dt.datetime(2025, 3, 1, 0, m)
    item = lambda i: {"id": i, "rootPlaceId": i, "name": f"g{i}", "playing": i, "visits": 5, "favoritedCount": 1}

    def pages(run, minute, ids):
        data = json.dumps({"data": [item(i) for i in ids]})
        return [(run, at(minute), "creator_games", 1, 1, data), (run, at(minute + 1), "details", None, 1, data),
                (run, at(minute + 2), "complete", None, None, "")]

    schema = "run_id string, fetched_at timestamp_ntz, feed string, owner_id bigint, page int, body string"
    responses = spark.createDataFrame(pages("1", 0, [1, 2]) + pages("2", 10, [2, 3, 4]), schema)
    spark.createDataFrame([], "id bigint, name string, description string, created_at timestamp_ntz, updated_at timestamp_ntz").write.parquet(
        str(tmp_path / "games.parquet"))
    spark.createDataFrame([], "game_id bigint, snapshot_time timestamp_ntz, playing int, visits bigint, favorites int, likes int, "
                          "dislikes int, icon_data binary, thumbnail_data binary").write.parquet(str(tmp_path / "snapshots.parquet"))
    spark.createDataFrame([], "url string, fetched_at timestamp_ntz, length bigint, content binary").write.parquet(
        str(tmp_path / "artwork_files.parquet"))

    from gamepulse.plans.ingest import IngestJob
    job = IngestJob(spark, str(tmp_path), str(tmp_path / "wh"))
    job.run(responses.where("run_id = '1'"))
    with monkeypatch.context() as m:
        m.setattr(job.quarantine_rows, "replace", lambda df: 1 / 0)  # comes after the snapshots, before the log
        with pytest.raises(ZeroDivisionError):
            job.run(responses)
    assert job.snapshots().count() == 5 and job.log().count() == 1
    again = IngestJob(spark, str(tmp_path), str(tmp_path / "wh"))
    again.run(responses)
    report = {r.run_id: (r.games_listed, r.games_upserted, r.snapshots_appended, r.snapshots_rejected) for r in again.log().collect()}
    assert report == {"1": (2, 2, 2, 0), "2": (3, 3, 3, 0)}
    assert again.snapshots().count() == 5 and again.games().count() == 4
