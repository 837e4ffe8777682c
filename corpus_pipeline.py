"""Cleans a document table for training in five stages, each written before the next one reads it.

Quality rules, repeated lines, near-duplicates and benchmark passages each take something out; the last stage
encodes what is left. ``run(spark, folder)`` does it all for the folder's ``documents`` and ``benchmark`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm import bpe, decontamination, line_dedup, quality, simhash
from gamepulse.llm.jobs import tokenizer_file
from gamepulse.session import new_run_folder
from gamepulse.sources.tables import load


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.judge_quality(docs).where("kept").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that three or more share, except in the newest; emptied documents go."""
    cut = line_dedup.drop_repeated_lines(docs)
    kept = cut.withColumns({"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")})
    return kept.where((F.col("n_dropped") == 0) | (F.btrim("text", F.lit(line_dedup.BLANK)) != "")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near-duplicates; rows without id stay."""
    copies = simhash.near_duplicates(docs, words=3, distance=3).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.find_benchmark(docs, load(spark, sf_dir, "benchmark")).where("not leaked").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and the text that they decode to."""
    return bpe.encode_documents(docs, tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", "decoded")


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaks),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded corpus. Each stage is written under the shared work folder and read again by the next."""
    folder = new_run_folder(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
