"""The learning job: features, labels, the three success models, and the learning cycle."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.functions.timefn import minus_days, ts_lit
from gamepulse.operators import catalog as C
from gamepulse.operators import changes as CH
from gamepulse.operators import features as FT
from gamepulse.operators import keywords as K
from gamepulse.operators import models as M
from gamepulse.plans.keywords import keyword_lists
from gamepulse.session import new_run_folder, work_dir
from gamepulse.sources.store import VersionedTable
from gamepulse.sources.tables import Tables

HISTORY_COLUMNS = ["training_date", "total_games", "successful_games", "model_accuracy", "top_features",
                   "model_version", "notes"]


class LearningJob:
    """Features and models for one data folder at ``as_of``.

    The feature table is checkpointed to the shared work folder once, so the
    split, the three fits and the reports do not recompute its joins.
    """

    def __init__(self, spark: SparkSession, data_dir: str, *, as_of=None, min_snapshots: int = 5,
                 snapshots: DataFrame | None = None, changes: DataFrame | None = None,
                 keywords: DataFrame | None = None, num_trees: int = 200, gbt_rounds: int = 150):
        self.spark = spark
        self.t = Tables(spark, data_dir)
        self.as_of = as_of
        self.min_snapshots = min_snapshots
        self.snapshots = snapshots if snapshots is not None else self.t.snapshots
        self.changes = changes if changes is not None else self.t.artwork_changes
        self.keywords = keywords if keywords is not None else self.t.keyword_scores
        self.num_trees, self.gbt_rounds = num_trees, gbt_rounds
        self._table = self._split = self._models = None

    def table(self, min_snapshots: int | None = None) -> DataFrame:
        ms = self.min_snapshots if min_snapshots is None else min_snapshots
        ft = FT.feature_table(self.t.games, self.snapshots, self.changes,
                              keyword_lists(self.spark, self.keywords, as_of=self.as_of), as_of=self.as_of,
                              min_snapshots=ms)
        if min_snapshots is not None:
            return ft
        if self._table is None:
            work_dir(self.spark)
            self._table = M.with_label(ft).checkpoint(eager=True)
        return self._table

    def split(self) -> DataFrame:
        if self._split is None:
            self._split = M.stratified_split(self.table()).cache()
        return self._split

    def train_rows(self) -> DataFrame:
        return self.split().where(~F.col("is_test"))

    def test_rows(self) -> DataFrame:
        return self.split().where(F.col("is_test"))

    def models(self, names: tuple[str, ...] | None = None) -> dict[str, PipelineModel]:
        if names is not None and self._models is None:
            return M.fit_models(self.train_rows(), num_trees=self.num_trees, gbt_rounds=self.gbt_rounds, names=names)
        if self._models is None:
            self._models = M.fit_models(self.train_rows(), num_trees=self.num_trees, gbt_rounds=self.gbt_rounds)
        return self._models

    def accuracy(self, models: dict[str, PipelineModel] | None = None) -> DataFrame:
        return M.model_accuracy(models or self.models(), self.test_rows())

    def importance(self) -> DataFrame:
        return M.feature_importance(self.models(("random_forest",))["random_forest"], self.spark)

    def history_row(self, version: str, note: str | None) -> DataFrame:
        """A training record with counts, best accuracy and every importance."""
        acc = self.accuracy().where("is_best").select(F.col("accuracy").alias("model_accuracy"))
        imp = self.importance().agg(F.map_from_entries(F.collect_list(F.struct("feature", "importance")))
                                    .alias("top_features"))
        counts = self.table().agg(F.count(F.lit(1)).cast("int").alias("total_games"),
                                  F.count_if("is_successful").cast("int").alias("successful_games"))
        return counts.crossJoin(acc).crossJoin(imp).select(
            ts_lit(self.as_of).alias("training_date"), "total_games", "successful_games", "model_accuracy",
            "top_features", F.lit(version).alias("model_version"), F.lit(note).cast("string").alias("notes"))

    def save_models(self, folder: str) -> dict[str, str]:
        paths = {}
        for name, m in self.models().items():
            paths[name] = f"{folder}/{name}"
            m.write().overwrite().save(paths[name])
        return paths


def _job(spark, data_dir, **kw) -> LearningJob:
    return LearningJob(spark, data_dir, **kw)


def feature_table(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    return _job(spark, data_dir, as_of=as_of).table().drop(M.LABEL)


def encode_categoricals(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    job = _job(spark, data_dir, as_of=as_of)
    from pyspark.ml import Pipeline
    enc = Pipeline(stages=M.encoders()).fit(job.train_rows())
    return enc.transform(job.split()).select("game_id", *[c for p in FT.CATEGORICAL for c in (p, f"{p}_code")])


def impute_median(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    job = _job(spark, data_dir, as_of=as_of)
    cols = M.NUMERIC
    imp = M.median_imputer(job.train_rows().select("game_id", *cols), cols)
    return imp.transform(job.split().select("game_id", *cols)).select(
        "game_id", *[F.col(f"{c}_f").alias(c) for c in cols])


def stratified_split(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    return _job(spark, data_dir, as_of=as_of).split().select("game_id", "is_successful", "is_test")


def standardize(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    job = _job(spark, data_dir, as_of=as_of)
    cols = M.NUMERIC
    train = job.train_rows().select("game_id", *cols).fillna(0.0)
    z = M.standardizer(train, cols)
    return z.transform(job.split().select("game_id", *cols).fillna(0.0)).select(
        "game_id", *[f"{c}_z" for c in cols])


def _train_one(spark, data_dir, name, **kw) -> DataFrame:
    job = _job(spark, data_dir, **kw)
    fitted = job.models((name,))
    est = fitted[name].stages[-1]
    acc = job.accuracy(fitted).drop("is_best")
    info = spark.createDataFrame([(name, est.__class__.__name__, int(getattr(est, "numNodes", 0) or 0)
                                   if not hasattr(est, "trees") else sum(t.numNodes for t in est.trees),
                                   int(job.train_rows().count()))],
                                 "model string, estimator string, total_nodes int, train_games int")
    return info.join(acc, "model", "left")


def train_decision_tree(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    return _train_one(spark, data_dir, "decision_tree", as_of=as_of)


def train_random_forest(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    return _train_one(spark, data_dir, "random_forest", as_of=as_of)


def train_gradient_boost(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    return _train_one(spark, data_dir, "gradient_boost", as_of=as_of)


def model_accuracy(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    return _job(spark, data_dir, as_of=as_of).accuracy()


def feature_importance(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    return _job(spark, data_dir, as_of=as_of).importance()


def score_games(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    """Scores every game with at least one snapshot using models fitted on the training rows."""
    job = _job(spark, data_dir, as_of=as_of)
    return M.score(job.models(("random_forest", "decision_tree")), job.table(min_snapshots=1))


def training_history(spark: SparkSession, data_dir: str, *, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Appends a training record to the history, saves the models and checks they reload."""
    root = warehouse or new_run_folder(spark, "training")
    job = _job(spark, data_dir, as_of=as_of)
    stored = Tables(spark, data_dir).training_runs.select(*HISTORY_COLUMNS)
    table = VersionedTable(spark, f"{root}/training_runs")
    base = table.read() if table.versions() else stored
    version = f"v{base.count() + 1}"
    paths = job.save_models(f"{root}/models/{version}")
    reloaded = {n: PipelineModel.load(p) for n, p in paths.items()}
    test = job.test_rows()
    for n, m in reloaded.items():
        a = m.transform(test).select("game_id", "prediction")
        b = job.models()[n].transform(test).select("game_id", F.col("prediction").alias("p0"))
        if a.join(b, "game_id").where(F.col("prediction") != F.col("p0")).count():
            raise RuntimeError(f"reloaded {n} scores differently")
    table.write(base.unionByName(job.history_row(version, f"models saved under {root}/models/{version}")))
    return table.read()


def learning_cycle(spark: SparkSession, data_dir: str, *, as_of=None, warehouse: str | None = None,
                   snapshots: DataFrame | None = None, keyword_refresh_days: int = 7,
                   min_training_games: int = 30) -> DataFrame:
    """Refresh keywords when stale, detect and score artwork changes, retrain when due, and report.

    State lives in versioned tables under ``warehouse``; each call is one cycle.
    Returns one summary row of what happened.
    """
    root = warehouse or new_run_folder(spark, "cycle")
    t = Tables(spark, data_dir)
    a = ts_lit(as_of)
    snaps = snapshots if snapshots is not None else t.snapshots
    kw_table = VersionedTable(spark, f"{root}/keyword_scores")
    log_table = VersionedTable(spark, f"{root}/artwork_changes")
    hist_table = VersionedTable(spark, f"{root}/training_runs")
    kw = kw_table.read() if kw_table.versions() else t.keyword_scores
    log = log_table.read() if log_table.versions() else t.artwork_changes
    hist = hist_table.read() if hist_table.versions() else t.training_runs.select(*HISTORY_COLUMNS)

    stale = kw.agg((F.coalesce(F.max("last_updated"), F.lit(None)) <= minus_days(a, keyword_refresh_days))
                   .alias("s")).first()["s"]
    refreshed = stale is None or bool(stale)
    if refreshed:
        cohort = C.popular_cohort(t.games, snaps, as_of=as_of)
        kw_table.write(K.upsert_keywords(kw, K.keyword_lift(cohort, K.keyword_candidates(cohort)), as_of=as_of))
        kw = kw_table.read()

    detected = CH.detect_asset_changes(snaps, log, as_of=as_of).cache()
    impacts = CH.change_impact(CH.pending_changes(log, as_of=as_of, limit=None), snaps, as_of=as_of).cache()
    n_detected, n_scored = detected.count(), impacts.count()
    log_table.write(CH.merge_change_log(log, detected, impacts, as_of=as_of))
    log = log_table.read()

    decision = C.retrain_decision(snaps, hist, as_of=as_of).first()
    job = LearningJob(spark, data_dir, as_of=as_of, snapshots=snaps, changes=log, keywords=kw)
    labelled = job.table().count() if decision["retrain"] else 0
    retrained, best_model, best_acc = False, None, None
    if decision["retrain"] and labelled >= min_training_games:
        version = f"v{hist.count() + 1}"
        job.save_models(f"{root}/models/{version}")
        hist_table.write(hist.unionByName(job.history_row(version, f"retrained: {decision['new_games']} new games")))
        best = job.accuracy().where("is_best").first()
        retrained, best_model, best_acc = True, best["model"], float(best["accuracy"])

    styles = CH.impact_by_style(log, as_of=as_of)
    weekly = K.weekly_keywords(kw, as_of=as_of)
    insight = CH.insight_summary(log, kw, K.active_keywords(kw), as_of=as_of)
    summary = spark.createDataFrame(
        [(refreshed, n_detected, n_scored, bool(decision["retrain"]), retrained, labelled, best_model, best_acc)],
        "keywords_refreshed boolean, changes_detected bigint, changes_scored bigint, retrain_due boolean, "
        "retrained boolean, labelled_games bigint, best_model string, best_accuracy double")
    return (summary.select(a.alias("as_of"), "*")
            .crossJoin(styles.agg(F.collect_list(F.struct(*styles.columns)).alias("impact_by_style")))
            .crossJoin(weekly.agg(F.collect_list(F.struct(*weekly.columns)).alias("weekly_keywords")))
            .crossJoin(insight.select(F.struct(*insight.columns).alias("insights"))))
