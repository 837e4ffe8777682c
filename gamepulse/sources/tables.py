"""Reading the stored tables of a data folder.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Reads are lazy,
so Catalyst pushes filters and column selections into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "games", "snapshots", "artwork_changes", "responses", "artwork_files", "artwork_faces",
    "keyword_scores", "training_runs",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return load(self.spark, self.data_dir, name)
        raise AttributeError(name)


def run_sql(spark: SparkSession, data_dir: str, statement: str, **values) -> DataFrame:
    """The result of a caller's SQL query over the stored tables, which it names as they are (``games``, ``snapshots``, ...).

    The query marks its values as ``:name``, and they are given as ``values``. They are never part of the statement's
    text, so no value can change what it does; a Python list is given as an array. The statement runs as a subquery:
    anything but a query, such as ``DROP TABLE``, fails to parse.

    While the statement is analysed, temporary views stand for the tables that it may name. A table whose name the
    session already uses for a view of its own is refused, as the view would otherwise be lost.
    """
    catalog = spark.catalog
    taken = {t.name for t in catalog.listTables() if t.isTemporary} & set(TABLES)
    if taken:
        raise ValueError(f"the session has views of its own named {', '.join(sorted(taken))}")
    made = []
    try:
        for name in TABLES:
            if name in statement.lower():
                load(spark, data_dir, name).createTempView(name)
                made.append(name)
        args = {k: F.array(*map(F.lit, v)) if isinstance(v, list) else v for k, v in values.items()}
        return spark.sql(f"SELECT * FROM (\n{statement.strip().rstrip(';')}\n)", args=args)
    finally:
        for name in made:
            catalog.dropTempView(name)


def stream(spark: SparkSession, data_dir: str, name: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a stream of its files.

    A table stored as a folder of Parquet files streams that folder; a table
    stored as one file streams its parent folder filtered to that file name.
    """
    from gamepulse.sources.store import filesystem

    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p = filesystem(spark, path)
    if fs.getFileStatus(p).isDirectory():
        return r.parquet(path)
    return r.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
