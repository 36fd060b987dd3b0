"""Prepares a training corpus: every stage reads what the one before it kept.

The stages drop texts of low quality, exact copies, near copies and documents that
contain benchmark items, then take words from each source up to its target share.
Each stage function takes (spark, docs, folder) and returns a DataFrame; all but the
last return the columns of `documents`. `docs` is a table as read from its files: a
row is known by its place there, since ids may be null or repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gridjobs.llm.copies import find_copies
from gridjobs.llm.decontamination import find_contained_items
from gridjobs.llm.mixing import mix_sources
from gridjobs.llm.near_copies import link_near_copies
from gridjobs.llm.quality import score_quality, train_quality
from gridjobs.session import broadcast_if_few, checkpoint_root, work_dir

LEAST_QUALITY = 0.7


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier scores at LEAST_QUALITY or more."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return score_quality(docs, train_quality(docs, labels)).where(F.col("score") >= LEAST_QUALITY).select(docs.columns)


def _placed(docs: DataFrame) -> DataFrame:
    """All columns and row_key, which no two rows share."""
    return docs.withColumn("row_key", F.xxhash64("_metadata.file_path", "_metadata.row_index"))


def _by_key(docs: DataFrame) -> DataFrame:
    """The texts, with the key of each row for its id."""
    return _placed(docs).select(F.col("row_key").alias("doc_id"), "text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    checkpoint_root(docs.sparkSession)
    return _placed(docs).join(broadcast_if_few(dropped.checkpoint()), "row_key", "left_anti").select(docs.columns)


def _without_others(docs: DataFrame, groups: DataFrame, kept: Column) -> DataFrame:
    """Drops all rows of each group (row_key, group) but the one whose key `kept` finds."""
    members = _placed(docs).select("row_key", "doc_id").join(groups, "row_key")
    return _without(docs, groups.join(members.groupBy("group").agg(kept.alias("row_key")), "row_key", "left_anti").select("row_key"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of the largest id in each group of equal texts."""
    path = work_dir(spark, "copies")
    find_copies(_by_key(docs)).where("group_size > 1").select(F.col("doc_id").alias("row_key"), F.col("keep_id").alias("group")).write.parquet(path)
    return _without_others(docs, spark.read.parquet(path), F.max(F.struct("doc_id", "row_key"))["row_key"])


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of the smallest id in each group of near copies; one without id only if none has one."""
    path = work_dir(spark, "near-copies")
    link_near_copies(_by_key(docs)).select(F.col("doc_id").alias("row_key"), F.col("component_id").alias("group")).write.parquet(path)
    return _without_others(docs, spark.read.parquet(path), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = find_contained_items(_by_key(docs), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _without(docs, leaks.select(F.col("doc_id").alias("row_key")).distinct())


def take_target_shares(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix, whole, with the number of words it takes from each (taken,
    repeats counted), their size, and the size and target of their source."""
    texts = _placed(docs).select(F.col("row_key").alias("doc_id"), F.col("doc_id").alias("own_id"), "text", "source")
    mix = mix_sources(texts, draw_by=("own_id", "text")).where("taken > 0").select(F.col("doc_id").alias("row_key"), "size", "source_size", "target", "taken")
    return _placed(docs).drop("size", "source_size", "target", "taken").join(mix, "row_key").drop("row_key")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", keep_one_copy),
    ("n-gram Jaccard join", keep_one_near_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", take_target_shares),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a folder, each stored before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
