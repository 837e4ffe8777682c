"""Ingest: landed responses -> catalog upserts and snapshot appends, plus data quality.

``IngestJob`` owns a warehouse folder holding the new table versions: the games
table (versioned), appended snapshots (partitioned by day), quarantines and the
log of processed runs. The stored tables of the data folder are the base and
are never written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.operators import ingest as I
from gamepulse.session import new_run_folder
from gamepulse.sources import responses as R
from gamepulse.sources.store import AppendTable, VersionedTable, exists
from gamepulse.sources.tables import Tables

LOG_SCHEMA = ("run_id string, completed_at timestamp_ntz, games_listed bigint, games_upserted bigint, "
              "snapshots_appended bigint, snapshots_rejected bigint")


class IngestJob:
    """Applies completed runs to the catalog and snapshot history, once each."""

    def __init__(self, spark: SparkSession, data_dir: str, warehouse: str | None = None):
        self.spark = spark
        self.tables = Tables(spark, data_dir)
        self.root = (warehouse or new_run_folder(spark, "ingest")).rstrip("/")
        self.games_table = VersionedTable(spark, f"{self.root}/games")
        self.appended = AppendTable(spark, f"{self.root}/snapshots_appended", "day", "run")
        self.quarantine_rows = AppendTable(spark, f"{self.root}/quarantine/snapshots", "run_id")
        self.quarantine_pages = AppendTable(spark, f"{self.root}/quarantine/pages", "run_id")
        self.log_path = f"{self.root}/ingest_log"

    def games(self) -> DataFrame:
        """The current games table."""
        return self._games_with_order().select(*I.GAME_COLUMNS)

    def _games_with_order(self) -> DataFrame:
        g = self.games_table.read()
        return g if g is not None else self.tables.games.select(*I.GAME_COLUMNS)

    def snapshots(self, besides: DataFrame | None = None) -> DataFrame:
        """Stored and appended snapshots, without those that the runs of ``besides`` appended."""
        base = self.tables.snapshots.select(*I.SNAPSHOT_COLUMNS)
        extra = self.appended.read()
        if extra is None:
            return base
        if besides is not None:
            extra = extra.join(besides.select("run_id"), "run_id", "left_anti")
        return base.unionByName(extra.select(*I.SNAPSHOT_COLUMNS))

    def log(self) -> DataFrame:
        if exists(self.spark, self.log_path):
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        return self.spark.createDataFrame([], LOG_SCHEMA)

    def run(self, responses: DataFrame, files: DataFrame | None = None) -> DataFrame:
        """Ingest every completed run of ``responses`` not yet in the log; returns their report rows.

        The log is written last. A run that an earlier attempt stored but didn't log is compared with the snapshots of
        other runs only, and its snapshots take the place of those it stored, so it counts and stores the same again.
        """
        files = files if files is not None else self.tables.artwork_files
        runs = I.completed_runs(responses).join(self.log().select("run_id"), "run_id", "left_anti").cache()
        if runs.isEmpty():
            runs.unpersist()
            return self.spark.createDataFrame([], LOG_SCHEMA).drop("completed_at")
        todo = responses.join(runs.select("run_id"), "run_id", "left_semi")
        self.quarantine_pages.replace(R.unparsable_pages(todo))
        held = [runs]

        def hold(df: DataFrame) -> DataFrame:
            held.append(df.persist())
            return held[-1]

        parts = I.run_inputs(todo, files, hold=hold)
        incoming = I.incoming_games(parts["deduped"], parts["described"], keep_listing_text=True)
        new_games = I.upsert_games(self._games_with_order(), incoming, runs)
        appended = I.new_snapshots(self.snapshots(besides=runs), parts["assembled"], runs)
        appended = hold(appended)
        report = hold(I.run_report(runs, parts["catalog"], parts["deduped"], appended, parts["assembled"]))
        report.count()
        self.games_table.write(new_games)
        self.appended.replace(appended.withColumns({"day": F.to_date("snapshot_time"), "run": F.col("run_id")}))
        self.quarantine_rows.replace(parts["assembled"].where(F.col("rejected")))
        logged = report.join(runs.select("run_id", "completed_at"), "run_id", "inner")
        logged.select(*[c.split(" ")[0] for c in LOG_SCHEMA.split(", ")]).write.mode("append").parquet(self.log_path)
        for df in held:
            df.unpersist()
        return report


def _t(spark, data_dir):
    return Tables(spark, data_dir)


def parse_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.parse_listings(_t(spark, data_dir).responses)


def parse_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.parse_memberships(_t(spark, data_dir).responses)


def parse_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.parse_details(_t(spark, data_dir).responses).select(
        "run_id", "game_id", "root_place_id", "name", "playing", "visits", "favorites", "snapshot_time")


def parse_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.parse_votes(_t(spark, data_dir).responses)


def parse_icon_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.parse_icon_urls(_t(spark, data_dir).responses)


def parse_thumbnail_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.parse_thumbnail_urls(_t(spark, data_dir).responses)


def scan_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.scan_assets(_t(spark, data_dir).artwork_files)


def creator_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.creator_catalog(_t(spark, data_dir).responses)


def distinct_game_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.distinct_game_ids(I.creator_catalog(_t(spark, data_dir).responses))


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.clean_catalog(I.creator_catalog(_t(spark, data_dir).responses))


def dedupe_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _t(spark, data_dir).responses
    return I.dedupe_catalog(I.clean_catalog(I.creator_catalog(r, with_order=True)))


def attach_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _t(spark, data_dir).responses
    return I.attach_descriptions(R.parse_details(r), R.parse_places(r))


def assemble_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return I.run_inputs(t.responses, t.artwork_files)["assembled"]


def default_run(responses: DataFrame) -> DataFrame:
    """The most recently completed run (ties by run id), as a one-row frame."""
    return (I.completed_runs(responses).orderBy(F.desc("completed_at"), F.desc("run_id")).limit(1)
            .select("run_id"))


def _one_run(responses: DataFrame, run_id: str | None) -> DataFrame:
    """``run_id, completed_at, run_time`` of one run (the default run when not given)."""
    times = responses.groupBy("run_id").agg(F.max("fetched_at").alias("run_time"))
    pick = default_run(responses) if run_id is None else responses.sparkSession.createDataFrame(
        [(run_id,)], "run_id string")
    return times.join(pick, "run_id", "inner").select("run_id", F.col("run_time").alias("completed_at"), "run_time")


def upsert_games(spark: SparkSession, data_dir: str, *, run_id: str | None = None,
                 warehouse: str | None = None) -> DataFrame:
    """Merge one run's catalog items into the games table; written as a new version."""
    t = _t(spark, data_dir)
    run = _one_run(t.responses, run_id)
    r = t.responses.join(run.select("run_id"), "run_id", "left_semi")
    parts = I.run_inputs(r, t.artwork_files)
    incoming = I.incoming_games(parts["deduped"], parts["described"], keep_listing_text=False)
    table = VersionedTable(spark, f"{warehouse or new_run_folder(spark, 'upsert')}/games")
    stored = table.read() if table.versions() else t.games.select(*I.GAME_COLUMNS)
    table.write(I.upsert_games(stored, incoming, run))
    return table.read().select(*I.GAME_COLUMNS)


def append_snapshots(spark: SparkSession, data_dir: str, *, run_id: str | None = None,
                     warehouse: str | None = None) -> DataFrame:
    """Append one run's accepted snapshots (day-partitioned); rejected rows go to a quarantine."""
    t = _t(spark, data_dir)
    root = warehouse or new_run_folder(spark, "append")
    run = _one_run(t.responses, run_id)
    r = t.responses.join(run.select("run_id"), "run_id", "left_semi")
    assembled = I.run_inputs(r, t.artwork_files)["assembled"]
    stored = t.snapshots.select(*I.SNAPSHOT_COLUMNS)
    appended_table = AppendTable(spark, f"{root}/snapshots_appended", "day")
    prior = appended_table.read()
    current = stored if prior is None else stored.unionByName(prior.select(*I.SNAPSHOT_COLUMNS))
    new = I.new_snapshots(current, assembled, run).drop("run_id")
    appended_table.append(new.withColumn("day", F.to_date("snapshot_time")))
    AppendTable(spark, f"{root}/quarantine/snapshots", "run_id").replace(assembled.where(F.col("rejected")))
    appended = appended_table.read()
    return stored if appended is None else stored.unionByName(appended.select(*I.SNAPSHOT_COLUMNS))


def ingest_runs(spark: SparkSession, data_dir: str, *, warehouse: str | None = None) -> DataFrame:
    """Ingest every completed run, oldest completion first; one report row per run."""
    job = IngestJob(spark, data_dir, warehouse)
    job.run(job.tables.responses)
    return job.log().drop("completed_at")


def ingest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return I.ingest_coverage(t.responses, t.snapshots)


def request_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.request_rate_audit(_t(spark, data_dir).responses)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.missing_profile(_t(spark, data_dir).games)


def data_quality_report(spark: SparkSession, data_dir: str, *, limit_per_minute: int = 100) -> DataFrame:
    """Missing values per games column, plus every minute over the request limit."""
    t = _t(spark, data_dir)
    miss = I.missing_profile(t.games).select(
        F.lit("missing").alias("kind"), F.col("column_name").alias("name"),
        F.col("pct_missing").alias("value"), F.col("missing").alias("count"))
    rate = (I.request_rate_audit(t.responses, limit_per_minute=limit_per_minute).where(~F.col("within_limit"))
            .select(F.lit("rate").alias("kind"), F.date_format("minute", "yyyy-MM-dd HH:mm").alias("name"),
                    F.col("requests").cast("double").alias("value"), F.col("requests").alias("count")))
    return miss.unionByName(rate)
