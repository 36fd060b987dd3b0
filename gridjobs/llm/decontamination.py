"""Finds documents that contain test items of a benchmark, with DataFrame functions only.

Items are short and documents may be long, so similarity between them is low even
when an item is contained whole. The search therefore asks for containment. Items
are partitioned by size; within a partition each item is known by the same number
of smallest shingle hashes, one more than the shingles that its largest item may
lack. A document that contains enough of an item must share one of them. Documents
keep the hashes up to the largest that any partition uses, and each pair that
shares one is verified by exact shingle containment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from gridjobs.session import checkpoint_root

BLANK_CHARACTERS = " \t\n\x0b\x0c\r"
BROADCAST_ROWS = 1_000_000


def shingle_hashes(text: Column, size: int) -> Column:
    """Hashes of all runs of `size` lower-cased words, in order; empty if there are fewer."""
    words = F.split(F.btrim(F.lower(text), F.lit(BLANK_CHARACTERS)), "[\\x20\\x09-\\x0D]+")
    # Binding the words to a lambda variable splits each text once.
    return F.flatten(F.transform(F.array(words), lambda w: F.when(
        F.size(w) >= size, F.transform(F.sequence(F.lit(1), F.size(w) - (size - 1)), lambda i: F.xxhash64(F.slice(w, i, size)))
    ).otherwise(F.array().cast("array<bigint>"))))


def find_contained_items(documents: DataFrame, benchmark: DataFrame, shingle: int = 5, containment: float = 0.8) -> DataFrame:
    """One row per document and test item that it contains: doc_id, item_id,
    n_shingles, n_shared, containment.

    An item counts as contained when at least `containment` of its distinct
    shingles occur in the document. Null texts and items of fewer than `shingle`
    words match nothing. Repeated documents and items are each reported; other
    columns are ignored."""
    checkpoint_root(documents.sparkSession)
    items = (benchmark.select("item_id", F.array_distinct(shingle_hashes(F.col("text"), shingle)).alias("item_shingles"))
             .withColumn("n_shingles", F.size("item_shingles")).where("n_shingles > 0").checkpoint())
    sketch = _sketches(items, containment).checkpoint()
    largest, n_hashes = sketch.agg(F.max("shingle"), F.count("*")).first()

    texts = documents.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")
    hashes = (texts.select("row_key", F.explode(shingle_hashes(F.col("text"), shingle)).alias("shingle"))
              .where(F.col("shingle") <= F.lit(largest)))
    pairs = (hashes.join(_small(sketch, n_hashes), "shingle").select("row_key", "item_shingles_key").distinct().checkpoint())

    keyed = items.withColumn("item_shingles_key", F.xxhash64("item_id", "item_shingles")).distinct()
    found = (texts.join(_small(pairs, pairs.count()), "row_key").join(_small(keyed, n_hashes), "item_shingles_key")
             .withColumn("n_shared", F.size(F.array_intersect("item_shingles", shingle_hashes(F.col("text"), shingle)))))
    return (found.withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
            .where(F.col("n_shared") >= _needed(F.col("n_shingles"), containment))
            .select("doc_id", "item_id", "n_shingles", "n_shared", "containment"))


def _needed(n_shingles: Column, containment: float) -> Column:
    # the subtraction keeps 0.8 * 10 from needing nine shingles
    return F.ceil(n_shingles * F.lit(containment) - 1e-9)


def _sketches(items: DataFrame, containment: float) -> DataFrame:
    """(item_shingles_key, shingle): the smallest hashes of each item, as many as
    its size partition, up to the next power of two, asks for."""
    upper = F.pow(F.lit(2.0), F.floor(F.log2("n_shingles")) + 1)
    hashes = F.slice(F.array_sort("item_shingles"), F.lit(1), (upper - _needed(upper, containment) + 1).cast("int"))
    return items.select(F.xxhash64("item_id", "item_shingles").alias("item_shingles_key"), F.explode(hashes).alias("shingle"))


def _small(rows: DataFrame, count: int) -> DataFrame:
    """Broadcasts a table of a counted, small size; beyond it Spark shuffles both sides."""
    return F.broadcast(rows) if count <= BROADCAST_ROWS else rows
