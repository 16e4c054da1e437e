"""From raw documents to packed training sequences, in four stages.

Each stage is a function (spark, docs, tables_dir) -> DataFrame that works on
all rows the stage before it kept. `run` stores the result of every stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalspan.llm.packing import pack_documents
from vitalspan.llm.quality import judge_quality
from vitalspan.llm.simhash import near_duplicates
from vitalspan.llm.suffixes import remove_repeated_passages
from vitalspan.session import run_folder


#: Shortest passage that is cut, in bytes: a little under 50 words of prose.
PASSAGE = 250


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows as `doc`, with `key`, a number for each distinct id and text, null ones included."""
    missing = F.concat_ws("", F.col("doc_id").isNull().cast("string"), F.col("text").isNull().cast("string"))
    return docs.select(F.xxhash64(missing, "doc_id", "text").alias("key"), F.struct("*").alias("doc"))


def _texts(keyed: DataFrame) -> DataFrame:
    """The columns that the operators read, with the key in place of the id."""
    return keyed.select(F.col("key").alias("doc_id"), "doc.text", "doc.lang")


def keep_prose(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, null and empty texts among them."""
    keyed = _keyed(docs)
    kept = judge_quality(_texts(keyed)).where("kept").select(F.col("doc_id").alias("key"))
    return keyed.join(kept, "key", "left_semi").select("doc.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; of repeated rows, one.

    Null and empty texts are one group.
    """
    keyed = _keyed(docs)
    groups = near_duplicates(_texts(keyed), shingle=3, max_bits=3)
    kept = groups.select(F.col("component_id").alias("key")).distinct()
    repeats = Window.partitionBy("key").orderBy("key")
    return (
        keyed.join(kept, "key", "left_semi")
        .withColumn("repeat", F.row_number().over(repeats))
        .where("repeat = 1")
        .select("doc.*")
    )


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of `PASSAGE` bytes and more that occur twice out of every document.

    `n_chars` follows the new text. Documents of which no text is left go, and
    with them null and empty texts; repeated rows are all repeated passages.
    """
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    cut = remove_repeated_passages(docs, length=PASSAGE, carry=others).where("text != ''")
    own = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*((own[c] if c in own else F.col("carried")[c]).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1024."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_prose),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = run_folder(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
