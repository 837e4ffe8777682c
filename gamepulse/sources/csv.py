"""Reading CSV files with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_csv(spark: SparkSession, path: str, *, schema=None) -> DataFrame:
    """Reads CSV with a header row; column types are inferred unless a schema is given.

    Quoted fields may span lines, and quotes inside fields are escaped by doubling.
    """
    r = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    r = r.schema(schema) if schema is not None else r.option("inferSchema", True)
    return r.csv(path)
