"""Turning landed runs into catalog upserts and snapshot appends.

Several runs are ingested in one set-based job rather than a loop: applying
runs in order is equivalent to "for each game, the newest run that lists it
wins the name, description and update time, and the oldest one sets the
creation time"; for snapshots, "stored rows win, then the oldest run". Both
are grouped aggregates keyed by game, so no run is ever processed on the
driver and a busy game collapses map-side.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.sources import responses as R

MAX_ASSET_BYTES = 10 * 1024 * 1024
SNAPSHOT_COLUMNS = ["game_id", "snapshot_time", "playing", "visits", "favorites", "likes", "dislikes",
                    "icon_data", "thumbnail_data"]
GAME_COLUMNS = ["id", "name", "description", "created_at", "updated_at"]


def scan_assets(files: DataFrame, *, max_bytes: int = MAX_ASSET_BYTES) -> DataFrame:
    """Landed artwork files; files over ``max_bytes`` keep no content and are flagged."""
    big = F.col("length") > max_bytes
    return files.select("url", "fetched_at", "length", F.when(~big, F.col("content")).alias("content"),
                        big.alias("oversized"))


def completed_runs(responses: DataFrame) -> DataFrame:
    """Runs that have a completion marker, with the marker time and the run's own time.

    ``run_time`` is the latest fetched_at of any row of the run (late pages included).
    """
    done = (responses.where(F.col("feed") == "complete").groupBy("run_id")
            .agg(F.min("fetched_at").alias("completed_at")))
    times = responses.groupBy("run_id").agg(F.max("fetched_at").alias("run_time"))
    return done.join(times, "run_id", "inner")


def tracked_creators(responses: DataFrame) -> DataFrame:
    return (responses.where((F.col("feed") == "creator_games") & F.col("owner_id").isNotNull())
            .select("run_id", F.col("owner_id").alias("creator_id")).distinct())


def creator_catalog(responses: DataFrame, *, with_order: bool = False) -> DataFrame:
    """Each tracked creator's own listings plus the listings of every group they belong to."""
    listings = R.parse_listings(responses, with_order=True)
    tracked = tracked_creators(responses)
    own = (listings.where(F.col("feed") == "creator_games")
           .select("run_id", F.col("owner_id").alias("creator_id"), F.lit("creator").alias("source"),
                   F.lit(None).cast("bigint").alias("group_id"), "game_id", "name", "description",
                   "fetched_at", "page", "pos"))
    members = R.parse_memberships(responses).join(tracked, ["run_id", "creator_id"], "left_semi")
    groups = listings.where(F.col("feed") == "group_games").select(
        "run_id", F.col("owner_id").alias("group_id"), "game_id", "name", "description", "fetched_at", "page", "pos")
    via_group = members.join(groups, ["run_id", "group_id"], "inner").select(
        "run_id", "creator_id", F.lit("group").alias("source"), "group_id", "game_id", "name", "description",
        "fetched_at", "page", "pos")
    out = own.unionByName(via_group)
    cols = ["run_id", "creator_id", "source", "group_id", "game_id", "name", "description"]
    return out if with_order else out.select(*cols)


def distinct_game_ids(catalog: DataFrame) -> DataFrame:
    return catalog.groupBy("run_id").agg(F.count(F.lit(1)).alias("entries"),
                                         F.count_distinct("game_id").alias("unique_games"))


def clean_catalog(catalog: DataFrame, *, name_len: int = 255, description_len: int = 2000) -> DataFrame:
    """Valid ids only; names and descriptions cut to their first code points."""
    extra = [c for c in ("fetched_at", "page", "pos") if c in catalog.columns]
    return catalog.where(F.col("game_id") > 0).select(
        "run_id", "game_id", F.substring("name", 1, name_len).alias("name"),
        F.substring("description", 1, description_len).alias("description"), *extra)


def dedupe_catalog(clean: DataFrame) -> DataFrame:
    """One item per (run, game): the longest description; ties to the first seen."""
    best = F.min(F.struct((-F.length("description")).alias("l"), "fetched_at", F.coalesce("page", F.lit(0)), "pos",
                          "name", "description"))
    return (clean.groupBy("run_id", "game_id").agg(best.alias("b"))
            .select("run_id", "game_id", F.col("b.name").alias("name"), F.col("b.description").alias("description")))


def attach_descriptions(details: DataFrame, places: DataFrame, *, with_match: bool = False) -> DataFrame:
    """Each detailed game's root-place description ('' when no place or no text)."""
    p = places.select("run_id", F.col("place_id").alias("root_place_id"), F.col("description").alias("place_text"),
                      F.lit(True).alias("matched"))
    j = details.select("run_id", "game_id", "root_place_id").join(p, ["run_id", "root_place_id"], "left")
    out = j.select("run_id", "game_id", "root_place_id", F.coalesce("place_text", F.lit("")).alias("description"),
                   (F.coalesce("matched", F.lit(False)) & F.col("place_text").isNotNull()).alias("has_text"))
    return out if with_match else out.drop("has_text")


def assemble_snapshots(deduped: DataFrame, details: DataFrame, votes: DataFrame, icons: DataFrame,
                       thumbs: DataFrame, assets: DataFrame) -> DataFrame:
    """One snapshot row per (run, game); rows with a NULL counter are flagged ``rejected``."""
    ids = deduped.select("run_id", "game_id")
    content = assets.select("url", "content")
    j = (ids.join(details, ["run_id", "game_id"], "inner")
         .join(votes, ["run_id", "game_id"], "left")
         .join(icons, ["run_id", "game_id"], "left")
         .join(thumbs, ["run_id", "game_id"], "left")
         .join(content.withColumnRenamed("url", "icon_url").withColumnRenamed("content", "icon_data"),
               "icon_url", "left")
         .join(content.withColumnRenamed("url", "thumbnail_url").withColumnRenamed("content", "thumbnail_data"),
               "thumbnail_url", "left"))
    return j.select(
        "run_id", "game_id", "snapshot_time", "playing", "visits", "favorites",
        F.coalesce("up_votes", F.lit(0)).cast("bigint").alias("likes"),
        F.coalesce("down_votes", F.lit(0)).cast("bigint").alias("dislikes"),
        "icon_data", "thumbnail_data",
        (F.col("playing").isNull() | F.col("visits").isNull() | F.col("favorites").isNull()).alias("rejected"))


def run_inputs(responses: DataFrame, files: DataFrame, *, hold: Callable[[DataFrame], DataFrame] = lambda df: df
               ) -> dict[str, DataFrame]:
    """The per-run building blocks shared by the ingest steps.

    ``hold`` gets the parsed pages that several steps read, none of them with images; a job may persist them.
    """
    catalog = hold(creator_catalog(responses, with_order=True))
    deduped = hold(dedupe_catalog(clean_catalog(catalog)))
    details = hold(R.parse_details(responses))
    return {
        "catalog": catalog,
        "deduped": deduped,
        "details": details,
        "described": attach_descriptions(details, R.parse_places(responses), with_match=True),
        "assembled": assemble_snapshots(deduped, details, R.parse_votes(responses), R.parse_icon_urls(responses),
                                        R.parse_thumbnail_urls(responses), scan_assets(files)),
    }


def incoming_games(deduped: DataFrame, described: DataFrame, *, keep_listing_text: bool) -> DataFrame:
    """Catalog rows of each run with their place description.

    Without a matching place text the description is '' or, with
    ``keep_listing_text``, the listing's own description.
    """
    d = described.select("run_id", "game_id", F.col("description").alias("place_text"), "has_text")
    j = deduped.join(d, ["run_id", "game_id"], "left")
    fallback = F.col("description") if keep_listing_text else F.lit("")
    return j.select("run_id", "game_id", "name",
                    F.when(F.coalesce("has_text", F.lit(False)), F.col("place_text")).otherwise(fallback)
                    .alias("description"))


ORDER_COLUMNS = ["updated_by", "created_by"]


def upsert_games(stored: DataFrame, incoming: DataFrame, runs: DataFrame) -> DataFrame:
    """Apply the incoming rows of the given runs, in run order, to the games table.

    ``runs`` holds ``run_id``, ``completed_at`` (the order) and ``run_time``.
    The result keeps, per row, the order of the run that last updated it and
    of the run that created it (``updated_by``, ``created_by``; NULL for rows
    no run has touched), so applying runs in any grouping gives the same table.
    """
    r = incoming.join(runs.select("run_id", "completed_at", "run_time"), "run_id", "inner")
    order = F.struct("completed_at", "run_id")
    newest = (r.groupBy("game_id").agg(
        F.max(F.struct(order.alias("o"), "name", "description", "run_time")).alias("n"),
        F.min(F.struct(order.alias("o"), "run_time")).alias("f"))
        .select(F.col("game_id").alias("id"), F.col("n.o").alias("i_upd"), F.col("n.name").alias("i_name"),
                F.col("n.description").alias("i_description"), F.col("n.run_time").alias("i_updated"),
                F.col("f.o").alias("i_cre"), F.col("f.run_time").alias("i_created"), F.lit(True).alias("__in")))
    order_type = "struct<completed_at: timestamp_ntz, run_id: string>"
    extra = [F.col(c) if c in stored.columns else F.lit(None).cast(order_type).alias(c) for c in ORDER_COLUMNS]
    s = stored.select(*GAME_COLUMNS, *extra, F.lit(True).alias("__st"))
    j = s.join(newest, "id", "full_outer")
    hit = F.coalesce(F.col("__in"), F.lit(False))
    old = F.coalesce(F.col("__st"), F.lit(False))
    wins = hit & (F.col("updated_by").isNull() | (F.col("i_upd") > F.col("updated_by")))
    earlier = hit & (~old | (F.col("created_by").isNotNull() & (F.col("i_cre") < F.col("created_by"))))
    return j.select(
        "id",
        F.when(wins, F.col("i_name")).otherwise(F.col("name")).alias("name"),
        F.when(wins, F.col("i_description")).otherwise(F.col("description")).alias("description"),
        F.when(earlier, F.col("i_created")).otherwise(F.col("created_at")).alias("created_at"),
        F.when(wins, F.col("i_updated")).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(wins, F.col("i_upd")).otherwise(F.col("updated_by")).alias("updated_by"),
        F.when(earlier, F.col("i_cre")).otherwise(F.col("created_by")).alias("created_by"))


def within_time_range(snapshots: DataFrame, probe: DataFrame, col: str = "snapshot_time") -> DataFrame:
    """Stored rows inside the probe's time range, filtered before any shuffle.

    The range is a one-row aggregate of the (small) probe, fetched first so the
    filter is literal: it reaches the Parquet scan, where row-group statistics
    and day partitions skip the older history instead of reading all of it.
    """
    lo, hi = probe.agg(F.min(col), F.max(col)).first()
    if lo is None:
        return snapshots.where(F.lit(False))
    return snapshots.where((F.col("snapshot_time") >= F.lit(lo)) & (F.col("snapshot_time") <= F.lit(hi)))


def new_snapshots(stored: DataFrame, assembled: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows to append: accepted, not already stored, one per key, the oldest run winning."""
    ok = (assembled.where(~F.col("rejected")).join(runs.select("run_id", "completed_at"), "run_id", "inner"))
    keys = within_time_range(stored.select("game_id", "snapshot_time"), ok)
    fresh = ok.join(keys, ["game_id", "snapshot_time"], "left_anti")
    first = F.min(F.struct(F.struct("completed_at", "run_id").alias("o"), "run_id",
                           *[c for c in SNAPSHOT_COLUMNS if c not in ("game_id", "snapshot_time")]))
    one = fresh.groupBy("game_id", "snapshot_time").agg(first.alias("r"))
    return one.select(
        F.col("r.run_id").alias("run_id"), "game_id", "snapshot_time",
        F.col("r.playing").cast("int").alias("playing"), F.col("r.visits").cast("bigint").alias("visits"),
        F.col("r.favorites").cast("int").alias("favorites"), F.col("r.likes").cast("int").alias("likes"),
        F.col("r.dislikes").cast("int").alias("dislikes"), F.col("r.icon_data").alias("icon_data"),
        F.col("r.thumbnail_data").alias("thumbnail_data"))


def run_report(runs: DataFrame, catalog: DataFrame, deduped: DataFrame, appended: DataFrame,
               assembled: DataFrame) -> DataFrame:
    listed = catalog.groupBy("run_id").agg(F.count_distinct("game_id").alias("games_listed"))
    ups = deduped.groupBy("run_id").agg(F.count(F.lit(1)).alias("games_upserted"))
    app = appended.groupBy("run_id").agg(F.count(F.lit(1)).alias("snapshots_appended"))
    rej = assembled.where(F.col("rejected")).groupBy("run_id").agg(F.count(F.lit(1)).alias("snapshots_rejected"))
    out = runs.select("run_id", "completed_at")
    for df in (listed, ups, app, rej):
        out = out.join(df, "run_id", "left")
    return out.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
                                  ("games_listed", "games_upserted", "snapshots_appended", "snapshots_rejected")])


def ingest_coverage(responses: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per completed run: games found, games whose snapshot was stored, and the share."""
    runs = completed_runs(responses).select("run_id")
    deduped = dedupe_catalog(clean_catalog(creator_catalog(responses, with_order=True)))
    found = deduped.select("run_id", "game_id").join(runs, "run_id", "left_semi")
    det = R.parse_details(responses).select("run_id", "game_id", "snapshot_time")
    probe = found.join(det, ["run_id", "game_id"], "inner")
    keys = within_time_range(snapshots.select("game_id", "snapshot_time"), probe).distinct()
    stored = probe.join(keys, ["game_id", "snapshot_time"], "left_semi")
    f = found.groupBy("run_id").agg(F.count_distinct("game_id").alias("games_found"))
    s = stored.groupBy("run_id").agg(F.count_distinct("game_id").alias("snapshots_stored"))
    j = runs.join(f, "run_id", "left").join(s, "run_id", "left").select(
        "run_id", F.coalesce("games_found", F.lit(0)).alias("games_found"),
        F.coalesce("snapshots_stored", F.lit(0)).alias("snapshots_stored"))
    return j.withColumn("pct_complete", F.when(F.col("games_found") > 0, F.bround(
        100.0 * F.col("snapshots_stored") / F.col("games_found"), 1)).otherwise(F.lit(0.0)))


def request_rate_audit(responses: DataFrame, *, limit_per_minute: int = 100) -> DataFrame:
    per = (responses.where(F.col("feed") != "complete")
           .groupBy(F.date_trunc("minute", "fetched_at").alias("minute")).agg(F.count(F.lit(1)).alias("requests")))
    return per.withColumn("within_limit", F.col("requests") <= limit_per_minute)


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column: row count, missing values (NULL, and NaN in floating columns) and percentage."""
    dtypes = dict(df.dtypes)

    def missing(c):
        x = F.col(f"`{c}`")
        cond = x.isNull() | F.isnan(x) if dtypes[c] in ("double", "float") else x.isNull()
        return F.count_if(cond).alias(c)

    counts = df.agg(F.count(F.lit(1)).alias("__total"), *[missing(c) for c in df.columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("missing")) for c in df.columns])
    out = counts.select("__total", F.explode(pairs).alias("p"))
    return out.select(
        "p.column_name", F.col("__total").alias("total_rows"), F.col("p.missing").alias("missing"),
        F.when(F.col("__total") > 0, F.bround(100.0 * F.col("p.missing") / F.col("__total"), 1))
        .otherwise(F.lit(0.0)).alias("pct_missing"))


def evolve_games(df: DataFrame) -> DataFrame:
    """Bring an older games table to the current columns (missing ones are NULL)."""
    types = {"id": "bigint", "name": "string", "description": "string", "created_at": "timestamp_ntz",
             "updated_at": "timestamp_ntz"}
    return df.select(*[F.col(c).cast(t) if c in df.columns else F.lit(None).cast(t).alias(c)
                       for c, t in types.items()])


def evolve_snapshots(df: DataFrame) -> DataFrame:
    """Bring an older snapshots table to the current columns.

    The binary artwork columns are added when missing, and the old URL columns
    are dropped only in that case.
    """
    missing_binary = not {"icon_data", "thumbnail_data"} <= set(df.columns)
    out = df
    for c in ("icon_data", "thumbnail_data"):
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("binary"))
    if missing_binary:
        out = out.drop("icon_url", "thumbnail_url")
    keep = SNAPSHOT_COLUMNS + [c for c in out.columns if c not in SNAPSHOT_COLUMNS]
    return out.select(*keep)
