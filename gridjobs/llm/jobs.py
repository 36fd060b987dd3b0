"""Named jobs over a folder of tables: each applies one operator of this package
to its whole table. Texts are reported as digests where their content is not asked for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gridjobs.llm.copies import find_copies
from gridjobs.llm.decontamination import find_contained_items
from gridjobs.llm.language_model import score_texts, train_language_model
from gridjobs.llm.mixing import mix_sources
from gridjobs.llm.near_copies import link_near_copies
from gridjobs.llm.passages import remove_repeated_passages
from gridjobs.llm.personal_data import KINDS, locate_personal_data
from gridjobs.llm.quality import score_quality, train_quality
from gridjobs.llm.sharding import shard_documents
from gridjobs.llm.toxicity import score_toxicity, train_toxicity
from gridjobs.llm.urls import judge_urls


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _fold(parts: int, part: int) -> Column:
    """Whether a document belongs to one of `parts` fixed parts of the corpus."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once passages of 35 words that repeat are removed."""
    kept = remove_repeated_passages(_documents(spark, folder), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain test items of the benchmark, with the share they contain."""
    return find_contained_items(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of every group of equal texts stays."""
    return find_copies(_documents(spark, folder)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a training mix takes from every document."""
    return mix_sources(_documents(spark, folder))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by sharing 85% of their four-word shingles."""
    return link_near_copies(_documents(spark, folder), shingle=4, threshold=0.85)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    documents = _documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    model = train_toxicity(documents, labels.where(~_fold(5, 0)))
    return score_toxicity(documents, model).select(
        "doc_id", _fold(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from good ones among three quarters of them."""
    documents = _documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = train_quality(documents.where(~_fold(4, 2)), labels.where(~_fold(4, 2)))
    return score_quality(documents.select("doc_id", "text"), model).select(
        "doc_id", _fold(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is blocked, and the rule that says so."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and spans by kind."""
    found = locate_personal_data(_documents(spark, folder))
    counted = KINDS[:4]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in counted]
    return found.select("doc_id", *counts, F.sha2(joined(of(*counted)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
                        F.size("spans").cast("bigint").alias("n_spans"))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under models learned from six sevenths of them."""
    documents = _documents(spark, folder)
    model = train_language_model(documents.where(~_fold(7, 2)))
    return score_texts(documents, model).select(
        "doc_id", _fold(7, 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score", "score")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards with equal numbers of documents, copies of a text kept together."""
    return shard_documents(_documents(spark, folder), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
