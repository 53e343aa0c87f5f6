"""The text operators over a folder of tables, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.llm import (
    exact_dedup,
    language_id,
    minhash,
    mixing,
    personal_data,
    sentencepiece_codec,
    simhash,
    substring_dedup,
    token_alignment,
    token_counts,
    url_filters,
)

# host, path, verdict
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages that occur earlier."""
    return substring_dedup.remove_repeats(_documents(spark, root)).drop("removed")


def fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of each document, and how close those of an edited and of another text are."""
    return simhash.compare_with_edits(_documents(spark, root))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document; a quarter of them is held out of the training to measure it."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = _documents(spark, root).select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language_id.train(docs.where("not held_out"))
    found = language_id.identify(docs.select("doc_id", "text", "held_out"), model)
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return minhash.near_duplicates(_documents(spark, root), shingle_words=4)


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Which pages the URL rules allow."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filters.judge_urls(spark.read.parquet(f"{root}/pages.parquet"), rules)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with the same text, of which the latest stays."""
    return exact_dedup.exact_groups(_documents(spark, root), keep="largest")


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document, and whether it exceeds a context of 512."""
    return token_counts.count_tokens(_documents(spark, root), _tokenizer("byte_bpe_50k.json"))


def encode_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of each document, and whether they give its text back."""
    return sentencepiece_codec.encode_documents(_documents(spark, root), _tokenizer("piece_bpe_32k.model"))


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    plan = mixing.plan_mixture(_documents(spark, root))
    taken = (F.col("size") * F.size("shards")).alias("taken")
    return plan.select("row.doc_id", "size", "source_size", "target", taken, "shards")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document, and a digest of what the patterns alone find."""
    found = personal_data.sanitise(_documents(spark, root))
    return found.withColumn("base_sha256", F.sha2("base_spans", 256)).drop("base_spans", "clean")


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer go together in each document."""
    files = _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")
    return token_alignment.align_tokens(_documents(spark, root), *files)
