"""Named corpus jobs: each applies one operator, with production settings, to a
whole table below ``data_dir`` and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm import (
    alignment,
    bpe,
    decontamination,
    language,
    ngram,
    packing,
    repeats,
    secret_scan,
    simhash,
    substrings,
    toxicity,
    vectors,
)
from tickerlens.llm.common import in_fold

TOXIC_FROM = 0.7


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with their SimHash and near-duplicate group (3-word shingles, 3 bits)."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), shingle=3, distance=3)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts of the fixed patterns, a digest of their spans, and all spans."""
    found = secret_scan.scan(table(spark, data_dir, "documents"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter("spans", lambda s: s.kind != "literal")
    return found.select("doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
                        F.sha2(text(base), 256).alias("base_sha256"), text("spans").alias("spans"), of("literal").alias("n_literal"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    made = bpe.encode_documents(table(spark, data_dir, "documents"), bpe.load_definition())
    return made.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of the ids."""
    docs = table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    model = toxicity.fit(docs, table(spark, data_dir, "labels"), ~held_out)
    return toxicity.predict(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold at least half of the words of a benchmark item."""
    return decontamination.contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as training sequences of 4,096 token ids."""
    return packing.pack(table(spark, data_dir, "documents"), packing.load_ranks(), end_id=50256, length=4096)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings within each label, linked at a cosine of 0.98."""
    return vectors.near_duplicates(table(spark, data_dir, "embeddings"), cosine=0.98)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the ids."""
    docs = table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    tables = language.train(docs.where(~held_out))
    return language.predict(docs, tables).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language model scores of every document, learned from six sevenths of the ids."""
    made = ngram.score(table(spark, data_dir, "documents"), ~in_fold(F.col("id"), 7, 2))
    return made.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document without the passages of 20 words that an earlier place holds."""
    made = repeats.without_repeats(table(spark, data_dir, "documents"), window=20)
    return made.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, with a digest of their groups."""
    made = alignment.align(table(spark, data_dir, "documents"), packing.load_ranks(), alignment.load_pieces())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return made.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"), "n_overlaps")


def shared_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document without the strings of 400 bytes that start anywhere else too."""
    made = substrings.without_shared(table(spark, data_dir, "documents"), window=400)
    return made.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
