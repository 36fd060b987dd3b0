"""Operators over raw and current fact deliveries.

A raw key is (run_id, source_tech, zone_id, year, category) compared exactly as
stored. Deliveries repeat and get corrected; the current fact of a key is the
latest delivery, ties going to the greatest value with null lowest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import digits_to_int, nan_to_null
from ..options import COST_CATEGORIES, DEFLATOR
from ..schemas import RAW_KEY
from ..sources.tables import small


def current_facts(raw: DataFrame, extra_keys: tuple[str, ...] = (), together: tuple[str, ...] = RAW_KEY) -> DataFrame:
    """One row per raw key holding its latest delivery; NaN becomes null.

    The facts are shuffled once, by default on the raw key (its finest grain, so a hot
    zone or a very large run spreads over many tasks). Within each task two
    hash aggregations follow without another shuffle: the greatest value per
    (key, loaded_at), nulls lowest, and then the value at the latest
    loaded_at, which is unique per key by then, so ties are settled exactly.
    Both aggregations keep only primitive buffers and stay hash-based; a max
    over a (time, value) struct would fall back to a sort-based aggregate.

    extra_keys are columns that depend only on the raw key (such as a mapped
    technology); grouping by them too changes no group. Facts that are equal in
    the columns of together, which depend only on the raw key too, share a task.
    """
    keys = [*RAW_KEY, *extra_keys]
    per_time = (
        raw.repartition(*together)
        .groupBy(*keys, "loaded_at")
        .agg(F.max(nan_to_null("value")).alias("value"))
    )
    return per_time.groupBy(*keys).agg(
        F.max_by("value", "loaded_at").alias("value"), F.max("loaded_at").alias("loaded_at")
    ).select(*keys, "value", "loaded_at")


def lowercase_keys(facts: DataFrame) -> DataFrame:
    """Lower-cases source_tech and category, and nothing else."""
    return facts.withColumns(
        {"source_tech": F.lower("source_tech"), "category": F.lower("category")}
    )


def rebase_currency(
    facts: DataFrame, deflator: float = DEFLATOR, categories=COST_CATEGORIES
) -> DataFrame:
    """Divides the values of cost categories by the deflator."""
    v = nan_to_null("value")
    return facts.withColumn(
        "value", F.when(F.lower("category").isin(list(categories)), v / F.lit(deflator)).otherwise(v)
    )


def parse_year(facts: DataFrame) -> DataFrame:
    """Adds year_num: the integer a digits-only label spells, else null."""
    return facts.withColumn("value", nan_to_null("value")).withColumn("year_num", digits_to_int("year"))


def fact_quality_profile(
    raw: DataFrame, tech_map: DataFrame, zone_regions: DataFrame, first_year: int = 2016
) -> DataFrame:
    """Per run: volume, repeats, corrections, missing values, out-of-scope rows.

    The facts are shuffled once, on their raw key; repeats and corrections are
    counted where they lie. Lookups join the configuration tables.
    """
    techs = small(tech_map.select(F.col("source_tech").alias("_src"), F.lit(True).alias("_tech_ok")))
    zones = small(zone_regions.select("zone_id", F.lit(True).alias("_zone_ok")))
    # NaN compares equal to NaN in Spark grouping, so a NaN key groups like any value.
    per_row = (
        raw.repartition(*RAW_KEY).groupBy(*RAW_KEY, "value", "loaded_at")
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("_src", F.lower("source_tech"))
        .join(techs, "_src", "left")
        .join(zones, "zone_id", "left")
    )
    per_key = per_row.groupBy(*RAW_KEY).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("value").isNull() | F.isnan("value"), F.col("copies")).otherwise(0)).alias("missing"),
        F.first(F.col("_tech_ok").isNull()).alias("unmapped_tech"),
        F.first(F.col("_zone_ok").isNull()).alias("unmapped_zone"),
    )
    year = digits_to_int("year")
    mixed = (F.col("source_tech") != F.lower("source_tech")) | (F.col("category") != F.lower("category"))
    return per_key.groupBy("run_id").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("bigint").alias("exact_repeats"),
        F.count(F.when(F.col("distinct_rows") > 1, 1)).cast("bigint").alias("corrected_keys"),
        F.sum("missing").cast("bigint").alias("missing_values"),
        F.sum(F.when(F.col("unmapped_tech"), F.col("rows")).otherwise(0)).cast("bigint").alias("unmapped_tech_rows"),
        F.sum(F.when(F.col("unmapped_zone"), F.col("rows")).otherwise(0)).cast("bigint").alias("unmapped_zone_rows"),
        F.sum(F.when(year < first_year, F.col("rows")).otherwise(0)).cast("bigint").alias("early_rows"),
        F.sum(F.when(mixed, F.col("rows")).otherwise(0)).cast("bigint").alias("mixed_case_rows"),
    )


def late_deliveries(raw: DataFrame, run_catalog: DataFrame) -> DataFrame:
    """Runs with deliveries after their result was published.

    Raw rows are first reduced per raw key (map-side combined), then per run.
    """
    published = run_catalog.filter(F.col("published_at").isNotNull()).select("run_id", "published_at")
    late = raw.join(published, "run_id").filter(F.col("loaded_at") > F.col("published_at"))
    per_key = late.groupBy(*RAW_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.max("loaded_at").alias("last"), F.first("published_at").alias("published_at")
    )
    return per_key.groupBy("run_id").agg(
        F.first("published_at").alias("published_at"),
        F.sum("n").cast("bigint").alias("late_rows"),
        F.count(F.lit(1)).cast("bigint").alias("late_keys"),
        F.max("last").alias("last_loaded_at"),
    )


def fact_history(raw: DataFrame) -> DataFrame:
    """Every value a raw key has had, with the time from which and to which it applied.

    Of deliveries with one time the greatest value counts, null lowest; NaN is
    null. A delivery that repeats the value before it starts no new version.
    """
    in_time = Window.partitionBy(*RAW_KEY).orderBy("loaded_at")
    delivered = raw.repartition(*RAW_KEY).groupBy(*RAW_KEY, "loaded_at").agg(F.max(nan_to_null("value")).alias("value"))
    first = F.row_number().over(in_time) == 1
    starts = delivered.withColumn("_new", first | ~F.col("value").eqNullSafe(F.lag("value").over(in_time))).filter("_new")
    return starts.select(*RAW_KEY, F.row_number().over(in_time).alias("version"), "value",
                         F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(in_time).alias("valid_to"))


def approx_distinct_keys(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct raw keys and zones per run.

    The key is hashed from its parts with a separator so that different keys
    never collide by concatenation.
    """
    key = F.concat_ws("\u0001", *RAW_KEY[1:])
    return raw.groupBy("run_id").agg(
        F.approx_count_distinct(key, rsd).cast("double").alias("keys_est"),
        F.approx_count_distinct("zone_id", rsd).cast("double").alias("zones_est"),
    )
