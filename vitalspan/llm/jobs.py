"""Corpus jobs over a folder of Parquet tables: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspan.llm import chat, exactdup, merkle, packing, pieces, ppm, quality, simhash, suffixes, tokens


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compare_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and a copy whose last third was replaced."""
    return merkle.compare_with_edits(_documents(spark, tables_dir))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 1024 tokens."""
    return packing.pack_documents(_documents(spark, tables_dir), _tokenizer("byte_bpe_50k.json"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the tokens of every document and mark those over 1024."""
    return tokens.count_tokens(_documents(spark, tables_dir), _tokenizer("byte_bpe_50k.json"), limit=1024)


def maximal_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training texts of the conversations that no longer log entry continues."""
    return chat.format_chats(spark.read.parquet(f"{tables_dir}/conversations.parquet"))


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document into pieces and decode it again."""
    return pieces.encode_pieces(_documents(spark, tables_dir), _tokenizer("piece_bpe_32k.model"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and keep-or-drop verdict of every document."""
    return quality.judge_quality(_documents(spark, tables_dir)).drop("char_distance", "word_distance")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_documents(spark, tables_dir), shingle=3, max_bits=3)


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document whose texts are equal but for white space, and the one to keep."""
    return exactdup.exact_duplicates(_documents(spark, tables_dir))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every byte of a 400-byte string that occurs twice in the corpus."""
    return suffixes.remove_repeated_passages(_documents(spark, tables_dir), length=400)


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model learned from about four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return ppm.score_texts(_documents(spark, tables_dir), held_out)
