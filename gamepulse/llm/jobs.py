"""The corpus jobs over a data folder: one function of ``(spark, data_dir)`` for each result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm import (bpe, chat, decontamination, language_id, line_dedup, prefix_trie, quality, sharding, simhash,
                           token_alignment, token_counts, toxicity)
from gamepulse.sources.tables import load

SHARDS = [f"shard-{i:03d}" for i in range(64)]


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size in bytes and tokens of each document, and whether it exceeds a context of 4,096 tokens."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model")).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from three quarters of the labelled ones; the rest is held out."""
    docs = load(spark, data_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language_id.fit_languages(docs.where(~F.col("held_out")))
    return docs.select("doc_id", "held_out", language_id.language("text", model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document among 64."""
    return sharding.assign_shards(load(spark, data_dir, "documents").select("doc_id"), "doc_id", SHARDS)


def leaked_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in documents: one row for each document and item, with place and edit distance."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark(docs, load(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("matches").alias("m")).select("doc_id", "m.*")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has and loses as repeats, and the digest of what stays."""
    docs = line_dedup.drop_repeated_lines(load(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, with digests of the token ids and of the text that they decode to."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode_documents(docs, tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged conversations rendered for training, without those that a longer one contains."""
    return chat.format_chats(load(spark, data_dir, "conversations"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts of each document and whether the quality rules keep it."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return quality.judge_quality(docs).drop("text", "lang")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of each document over 3-word shingles and the group of documents within 3 bits, link by link."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return simhash.near_duplicates(docs, words=3, distance=3).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each beginning that conversations share, with the characters that caching it and all longer ones
    saves, and a digest of the ids of the conversations that end there."""
    trie = prefix_trie.prefix_trie(turns, conversations)
    digest = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return trie.nodes.join(prefix_trie.ends_digest(trie.ends), ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"), digest)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labels of four fifths of the documents; the rest is held out."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(docs, load(spark, data_dir, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how common its links are in the corpus."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    found = token_alignment.link_support(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
