"""Prepare a document corpus for model training, stage by stage.

Toxic documents go, one document of each near-duplicate group stays, documents
that hold benchmark passages go, secrets are blanked out, and what is left is
encoded as token ids.  Every stage but the last returns the columns of its
input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm import bpe, decontamination, secret_scan, simhash, toxicity
from tickerlens.llm.common import in_fold
from tickerlens.llm.jobs import TOXIC_FROM, table
from tickerlens.session import checkpoint_dir

SECRET_MARK = "[secret]"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity limit."""
    model = toxicity.fit(docs, table(spark, sf_dir, "labels"), ~in_fold(F.col("doc_id"), 3, 1))
    return toxicity.without_toxic(docs, model, TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_per_group(docs, shingle=3, distance=3)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontamination.without_items(docs, table(spark, sf_dir, "benchmark"))


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their secrets replaced by a mark and their length kept up to date."""
    made = secret_scan.redact(docs, SECRET_MARK)
    if "n_chars" in made.columns:
        length = F.length("text").cast(made.schema["n_chars"].dataType)
        made = made.withColumn("n_chars", F.when(F.contains("text", F.lit(SECRET_MARK)), length).otherwise(F.col("n_chars")))
    return made


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document as little-endian 32-bit integers, and whether they decode to its text."""
    made = bpe.encode_documents(docs, bpe.load_definition())
    return made.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
                       F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("secrets", blank_secrets),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is
    written below the shared checkpoint folder and read by the next one."""
    docs = table(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
