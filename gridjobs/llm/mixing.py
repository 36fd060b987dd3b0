"""Mixes sources to target weights, with DataFrame functions only.

Every source gets a word budget. Complete epochs over the source come first; the
rest of the budget is filled by weighted sampling without replacement after
Efraimidis and Spirakis: each document draws an exponential key divided by its
weight, and the documents with the smallest keys are taken until the budget is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gridjobs.session import checkpoint_root

WORD = "[^\\\\x20\\\\x09-\\\\x0D]+"
SYMBOLS = "*%&$#!|<>{}=~^"
ROWS_PER_BUCKET = 5_000


def share_of_plain_text(text: Column) -> Column:
    """1 for text without symbols, near 0 for text made of them; never 0."""
    plain = F.length(F.translate(text, SYMBOLS, ""))
    return F.greatest((plain + 1) / (F.length(text) + 1), F.lit(0.01))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3,
                quality: Column | None = None, seed: int = 0, draw_by: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """One row per row of `documents`: doc_id, source, size, source_size, target, taken.

    Sources in code-point order, null last, weigh `weights` in turn and share the
    total number of words; no source gets more than max_epochs times its own size,
    and what it leaves goes to the others by weight. `taken` counts the words taken
    from a document, repeats included; the last document of a source is cut where
    the budget ends. `quality` is a positive column of `documents` that scales the
    sampling keys; by default the share of plain text. Null texts have no words. A
    table without words gets targets of 0. The same rows give the same mix; the
    columns `draw_by` decide a document's luck."""
    checkpoint_root(documents.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    words = documents.select(
        "doc_id", "source", F.expr(f"cast(regexp_count(coalesce(text, ''), '{WORD}') as bigint)").alias("size"),
        (quality if quality is not None else share_of_plain_text(text)).cast("double").alias("quality"),
        F.xxhash64(*draw_by, F.lit(seed)).alias("draw"),
    ).checkpoint()

    # Exponential keys: smaller is earlier, and a double weight halves the key.
    uniform = (F.shiftrightunsigned("draw", 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    keyed = words.withColumn("sample_key", -F.log(uniform) / F.col("quality"))
    targets = source_targets(words, weights, max_epochs)

    # Prefix sums in two steps, so that a source of any size spreads over many tasks.
    rows = keyed.join(targets, keyed["source"].eqNullSafe(targets["of_source"]))
    rows = rows.withColumn("bucket", F.floor((1 - F.exp(-F.col("sample_key"))) * F.ceil(F.col("n_rows") / ROWS_PER_BUCKET)))
    within = Window.partitionBy("source_no", "bucket").orderBy("sample_key", "doc_id", "draw").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("source_no", "bucket").agg(F.sum("size").alias("bucket_size"))
               .select("source_no", "bucket", F.coalesce(F.sum("bucket_size").over(before), F.lit(0)).alias("offset")))
    earlier = F.col("offset") + F.coalesce(F.sum("size").over(within), F.lit(0))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("budget") / F.col("source_size"))).otherwise(0)
    rest = F.col("budget") - epochs * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - earlier))
    return rows.join(offsets, ["source_no", "bucket"]).select(
        "doc_id", "source", "size", "source_size", "target", (epochs * F.col("size") + part).cast("bigint").alias("taken"))


def source_targets(words: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """One row per source: of_source, source_no, n_rows, source_size, target, budget.

    Sources meet their cap in the order of cap / weight. With the first k of them
    capped, the others share what is left by weight. The right k is the first at
    which the next source stays below its cap; later ones would share less."""
    sources = words.groupBy(F.col("source").alias("of_source")).agg(
        F.count("*").alias("n_rows"), F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("of_source").asc_nulls_last())
    sources = sources.withColumn("source_no", F.row_number().over(in_order))
    turn = F.array(*(F.lit(float(w)) for w in weights))
    sources = (sources.withColumn("weight", F.get(turn, (F.col("source_no") - 1) % len(weights)))
               .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs))))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    capped = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    level = F.when(F.col("cap") / F.col("weight") >= (total - capped) / sharing, (total - capped) / sharing)
    sources = sources.withColumn("level", level)
    shared = F.max("level").over(Window.partitionBy())
    target = F.least(F.col("cap"), F.coalesce(shared * F.col("weight"), F.col("cap")))
    return (sources.withColumn("target", target).withColumn("budget", F.round("target").cast("bigint"))
            .select("of_source", "source_no", "n_rows", "source_size", "target", "budget"))
