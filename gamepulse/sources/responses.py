"""Parsing landed API responses into typed rows.

Bodies are parsed once into Spark's VARIANT type with ``try_parse_json``
(invalid JSON becomes NULL instead of failing the job), then projected with
path lookups. ``data`` is read as ``array<variant>`` so one malformed item is
skipped without losing its neighbours. Everything stays JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
ENVELOPE = ["run_id", "fetched_at", "feed", "owner_id", "page"]


def vget(v: Column, path: str, typ: str = "variant") -> Column:
    return F.try_variant_get(v, path, typ)


def jtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def id_value(v: Column) -> Column:
    """Numeric value of a JSON integer or a string of ASCII digits (else NULL)."""
    t = jtype(v)
    s = vget(v, "$", "string")
    return (F.when(t.isin(INT_TYPES), vget(v, "$", "bigint"))
            .when((t == "STRING") & s.rlike("^[0-9]+$"), s.try_cast("bigint")))


def valid_id(v: Column) -> Column:
    """A game id: a JSON integer or ASCII digit string above 0; anything else is NULL."""
    x = id_value(v)
    return F.when(x > 0, x)


def lenient_int(v: Column, *, missing=0, null=None, fractions: bool = False) -> Column:
    """Integer conversion of a JSON value.

    Missing key -> ``missing``; explicit null -> ``null``; JSON integers and
    integer text convert; decimals convert by truncation when ``fractions``;
    anything else gives 0.
    """
    t = jtype(v)
    s = F.trim(vget(v, "$", "string"))
    conv = (F.when(t.isin(INT_TYPES), vget(v, "$", "bigint"))
            .when((t == "STRING") & s.rlike("^[+-]?[0-9]+$"), F.coalesce(s.try_cast("bigint"), F.lit(0).cast("bigint"))))
    if fractions:
        conv = conv.when(t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT"),
                         F.coalesce(vget(v, "$", "double").try_cast("bigint"), F.lit(0).cast("bigint")))
    return (F.when(v.isNull(), F.lit(missing).cast("bigint"))
            .when(F.is_variant_null(v), F.lit(null).cast("bigint"))
            .otherwise(F.coalesce(conv, F.lit(0).cast("bigint"))))


def text_or(v: Column, default: str = "") -> Column:
    """A JSON string (other scalars as their text); missing or null -> ``default``."""
    return F.when(v.isNull() | F.is_variant_null(v), F.lit(default)).otherwise(
        F.coalesce(vget(v, "$", "string"), F.lit(default)))


def items(responses: DataFrame, feeds: list[str], *, path: str = "$.data") -> DataFrame:
    """One row per object item of the array at ``path``, with its 0-based position."""
    r = responses.where(F.col("feed").isin(feeds)).select(*ENVELOPE, F.try_parse_json("body").alias("__v"))
    r = r.select(*ENVELOPE, vget(F.col("__v"), path, "array<variant>").alias("__a")).where(F.col("__a").isNotNull())
    e = r.select(*ENVELOPE, F.posexplode("__a").alias("pos", "item"))
    return e.where(jtype(F.col("item")).startswith("OBJECT"))


def latest_per_key(df: DataFrame, key: list[str], value_cols: list[str]) -> DataFrame:
    """Per key, the row with the latest fetched_at; then the later page, then the later item."""
    order = F.struct("fetched_at", F.coalesce("page", F.lit(-1)), "pos")
    packed = df.select(*key, F.struct(order.alias("o"), *value_cols).alias("r"))
    return packed.groupBy(*key).agg(F.max("r").alias("r")).select(*key, *[F.col(f"r.{c}").alias(c)
                                                                          for c in value_cols])


def parse_listings(responses: DataFrame, *, max_pages: int = 100, with_order: bool = False) -> DataFrame:
    """Listing items of creator and group pages (first ``max_pages`` pages per owner)."""
    it = items(responses.where(F.col("page") <= max_pages), ["creator_games", "group_games"])
    item = F.col("item")
    raw_id = vget(item, "$.id")
    id_num = id_value(raw_id)
    fallback = (raw_id.isNull() | F.is_variant_null(raw_id) | (id_num == 0)
                | ((jtype(raw_id) == "STRING") & (vget(raw_id, "$", "string") == "")))
    gid = F.when((F.col("feed") == "group_games") & fallback, valid_id(vget(item, "$.universeId"))) \
        .otherwise(valid_id(raw_id))
    out = it.select(*ENVELOPE, "pos", gid.alias("game_id"), text_or(vget(item, "$.name")).alias("name"),
                    text_or(vget(item, "$.description")).alias("description")).where(F.col("game_id").isNotNull())
    cols = ["run_id", "feed", "owner_id", "page", "game_id", "name", "description"]
    return out.select(*cols, "fetched_at", "pos") if with_order else out.select(*cols)


def parse_memberships(responses: DataFrame) -> DataFrame:
    it = items(responses, ["memberships"])
    g = valid_id(vget(F.col("item"), "$.group.id"))
    return (it.select("run_id", F.col("owner_id").alias("creator_id"), g.alias("group_id"))
            .where(F.col("group_id").isNotNull() & F.col("creator_id").isNotNull()).distinct())


def parse_details(responses: DataFrame) -> DataFrame:
    """Live counters, name and root place per (run, game); the latest item wins."""
    it = items(responses, ["details"])
    item = F.col("item")
    uni = vget(item, "$.universeId")
    use_id = uni.isNull() | F.is_variant_null(uni) | (F.coalesce(id_value(uni), F.lit(-1)) == 0)
    gid = F.when(use_id, valid_id(vget(item, "$.id"))).otherwise(valid_id(uni))
    rows = it.select(
        *ENVELOPE, "pos", gid.alias("game_id"),
        lenient_int(vget(item, "$.rootPlaceId")).alias("root_place_id"),
        text_or(vget(item, "$.name")).alias("name"),
        lenient_int(vget(item, "$.playing")).alias("playing"),
        lenient_int(vget(item, "$.visits")).alias("visits"),
        lenient_int(vget(item, "$.favoritedCount")).alias("favorites"),
    ).where(F.col("game_id").isNotNull())
    rows = rows.withColumn("snapshot_time", F.col("fetched_at"))
    return latest_per_key(rows, ["run_id", "game_id"],
                          ["root_place_id", "name", "playing", "visits", "favorites", "snapshot_time"])


def parse_votes(responses: DataFrame) -> DataFrame:
    it = items(responses, ["votes"])
    item = F.col("item")
    rows = it.select(*ENVELOPE, "pos", valid_id(vget(item, "$.id")).alias("game_id"),
                     lenient_int(vget(item, "$.upVotes"), null=0, fractions=True).alias("up_votes"),
                     lenient_int(vget(item, "$.downVotes"), null=0, fractions=True).alias("down_votes"),
                     ).where(F.col("game_id").isNotNull())
    return latest_per_key(rows, ["run_id", "game_id"], ["up_votes", "down_votes"])


def _url(v: Column) -> Column:
    return F.when(jtype(v) == "STRING", vget(v, "$", "string"))


def parse_icon_urls(responses: DataFrame) -> DataFrame:
    it = items(responses, ["icons"])
    item = F.col("item")
    rows = it.select(*ENVELOPE, "pos", valid_id(vget(item, "$.targetId")).alias("game_id"),
                     _url(vget(item, "$.imageUrl")).alias("icon_url"))
    rows = rows.where(F.col("game_id").isNotNull() & (F.length("icon_url") > 0))
    return latest_per_key(rows, ["run_id", "game_id"], ["icon_url"])


def parse_thumbnail_urls(responses: DataFrame) -> DataFrame:
    it = items(responses, ["thumbnails"])
    item = F.col("item")
    first = F.try_element_at(vget(item, "$.thumbnails", "array<variant>"), F.lit(1))
    state = F.when(jtype(vget(first, "$.state")) == "STRING", vget(first, "$.state", "string"))
    rows = it.select(*ENVELOPE, "pos", valid_id(vget(item, "$.universeId")).alias("game_id"),
                     state.alias("state"), _url(vget(first, "$.imageUrl")).alias("thumbnail_url"))
    rows = rows.where(F.col("game_id").isNotNull() & (F.col("state") == "Completed")
                      & (F.length("thumbnail_url") > 0))
    return latest_per_key(rows, ["run_id", "game_id"], ["thumbnail_url"])


def parse_places(responses: DataFrame) -> DataFrame:
    """Place descriptions per (run, place); the latest wins. Non-string text is NULL."""
    it = items(responses, ["places"], path="$")
    item = F.col("item")
    d = vget(item, "$.description")
    rows = it.select(*ENVELOPE, "pos", valid_id(vget(item, "$.placeId")).alias("place_id"),
                     F.when(jtype(d) == "STRING", vget(d, "$", "string")).alias("description"))
    rows = rows.where(F.col("place_id").isNotNull())
    return latest_per_key(rows, ["run_id", "place_id"], ["description"])


def unparsable_pages(responses: DataFrame) -> DataFrame:
    """Pages whose body is not valid JSON, or lacks the expected array (quarantine)."""
    v = F.try_parse_json("body")
    arr_path = F.when(F.col("feed") == "places", vget(v, "$", "array<variant>")).otherwise(
        vget(v, "$.data", "array<variant>"))
    bad = (v.isNull() | arr_path.isNull()) & (F.col("feed") != "complete")
    return responses.where(bad).withColumn("reason", F.when(v.isNull(), "invalid_json").otherwise("no_data_array"))
