"""Scans of the model results and the configuration tables.

Every table is one Parquet dataset named ``<table>.parquet`` under a folder.
Configuration tables describe technologies, zones and regions, not runs, so
they stay small as the facts grow. Their row counts are checked once when
they are loaded (one small job); while every one is within
``CONFIG_BROADCAST_ROWS`` the joins of facts against them are broadcast,
otherwise the hint is dropped and Spark plans an ordinary shuffled join
(adaptive execution may still broadcast a side it measures to be small).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType, TimestampNTZType, TimestampType

from ..schemas import CONFIG_COLUMNS, CONFIG_KEYS, RAW_FACTS, TABLE_COLUMNS
from ..session import checkpoint_root
from .text_tables import FILE, read_text_table, text_cells

log = logging.getLogger(__name__)

# Largest configuration table, in rows, that joins broadcast to every task.
CONFIG_BROADCAST_ROWS = 1_000_000

# Session setting that records whether the loaded configuration passed the check.
BROADCAST_CONF = "gridjobs.config.broadcast"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_instants(spark: SparkSession, *paths: str) -> DataFrame:
    """Parquet files with wall-clock times (stored without a time zone) read as
    UTC, whatever the session's zone, so that they compare with the times that
    the jobs stamp themselves and with those that streams read."""
    schema = spark.read.parquet(*paths).schema
    fields = [StructField(f.name, TimestampType(), f.nullable) if isinstance(f.dataType, TimestampNTZType) else f
              for f in schema.fields]
    return spark.read.schema(StructType(fields)).parquet(*paths)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads one table of a folder of Parquet tables, with its declared columns."""
    return spark.read.schema(TABLE_COLUMNS[name]).parquet(table_path(folder, name))


def read_raw_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw fact deliveries: repeats, corrections, NaN and mixed case included."""
    return read_table(spark, folder, "run_facts").select(
        "run_id", "source_tech", "zone_id", "year", "category", "value", "loaded_at"
    )


def scan_facts(spark: SparkSession, paths, fmt: str = "parquet", rename: dict[str, str] | None = None) -> DataFrame:
    """Raw facts of many runs in one scan, from Parquet or headed CSV.

    rename maps the source's column names to the canonical ones, for model
    versions that label them differently.
    """
    if fmt == "csv":
        source = {v: k for k, v in (rename or {}).items()}
        schema = StructType([StructField(source.get(f.name, f.name), f.dataType) for f in RAW_FACTS.fields])
        df = read_text_table(spark, [paths] if isinstance(paths, str) else paths, schema)
    elif fmt == "parquet":
        df = read_instants(spark, *([paths] if isinstance(paths, str) else paths))
    else:
        raise ValueError(f"unknown fact format {fmt!r}; use 'parquet' or 'csv'")
    if rename:
        df = rename_columns(df, rename)
    return df.select(*[f.name for f in RAW_FACTS.fields])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Gives source columns their canonical names; unknown names are an error."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"columns to rename are missing: {missing}")
    return df.withColumnsRenamed(mapping)


@dataclass(frozen=True)
class ConfigTables:
    """The configuration of the impact model as DataFrames."""

    tech_map: DataFrame
    tech_specs: DataFrame
    zone_regions: DataFrame
    model_constants: DataFrame
    local_shares: DataFrame
    tech_outputs: DataFrame
    cost_structure: DataFrame
    impact_multipliers: DataFrame
    regional_values: DataFrame

    @property
    def modelled_tech_map(self) -> DataFrame:
        """tech_map restricted to technologies the impact model covers."""
        return self.tech_map.join(self.tech_specs.select("tech"), "tech", "left_semi")


# Row counts already taken, per configuration folder. Configuration does
# not change while a process runs jobs over it.
_COUNTED: dict[tuple[str, tuple[str, ...]], dict[str, int]] = {}


def config_row_counts(spark: SparkSession, folder: str, names) -> dict[str, int]:
    """Row counts of the stored configuration tables (copies included, so an
    upper bound of the loaded size), in one job per folder and process."""
    names = tuple(names)
    memo = _COUNTED.get((folder, names))
    if memo is not None:
        return memo
    parts = [read_table(spark, folder, n).select(F.lit(n).alias("name")) for n in names]
    counted = reduce(DataFrame.unionByName, parts).groupBy("name").count().collect()
    found = {r["name"]: r["count"] for r in counted}
    counts = {name: int(found.get(name, 0)) for name in names}
    _COUNTED[(folder, names)] = counts
    return counts


def load_config(spark: SparkSession, folder: str, check_sizes: bool = True) -> ConfigTables:
    """Loads the configuration and decides whether joins against it broadcast."""
    names = ConfigTables.__dataclass_fields__.keys()
    tables = {n: read_table(spark, folder, n) for n in names}
    if check_sizes:
        _allow_broadcast(spark, config_row_counts(spark, folder, names))
    return ConfigTables(**tables)


def load_text_config(spark: SparkSession, folder: str) -> ConfigTables:
    """The configuration from headed text files, <table>.csv, as users edit them.

    Columns are found by their names in any order. Every table is read once, checked
    against its declared columns and types, and stored in the checkpoint folder; a
    missing column or a cell of the wrong type stops the load and is named."""
    checkpoint_root(spark)
    tables = {name: read_text_table(spark, [f"{folder.rstrip('/')}/{name}.csv"], StructType.fromDDL(columns)).drop(FILE).checkpoint()
              for name, columns in CONFIG_COLUMNS.items()}
    counts = reduce(DataFrame.unionAll, [t.select(F.lit(n).alias("name")) for n, t in tables.items()]).groupBy("name").count().collect()
    _allow_broadcast(spark, {r["name"]: r["count"] for r in counts})
    return ConfigTables(**tables)


def _allow_broadcast(spark: SparkSession, counts: dict[str, int]) -> None:
    too_big = {n: c for n, c in counts.items() if c > CONFIG_BROADCAST_ROWS}
    if too_big:
        log.warning("configuration tables over %d rows, joins will shuffle: %s", CONFIG_BROADCAST_ROWS, too_big)
    spark.conf.set(BROADCAST_CONF, "false" if too_big else "true")


def config_cells(config: ConfigTables) -> DataFrame:
    """Every cell of the configuration as a row, to compare or search whole configurations.

    table_name, row_key (the cells of the table's key, joined by '|'), column_name, and
    the cell: num_value for numbers, text_value for all else."""
    parts = []
    for name, keys in CONFIG_KEYS.items():
        table = getattr(config, name)
        numbers = {f.name for f in table.schema.fields if f.dataType == DoubleType()}
        texts = text_cells(table)
        cells = F.array(*(F.struct(
            F.lit(c).alias("column_name"), (F.lit(None) if c in numbers else F.col(c)).cast("string").alias("text_value"),
            (F.col(c) if c in numbers else F.lit(None)).cast("double").alias("num_value")) for c in texts.columns))
        parts.append(texts.select(F.lit(name).alias("table_name"), F.concat_ws("|", *keys).alias("row_key"), F.inline(cells)))
    return reduce(DataFrame.unionByName, parts)


def small(df: DataFrame) -> DataFrame:
    """A configuration-derived DataFrame, marked for broadcast when the loaded
    configuration passed the size check."""
    allowed = df.sparkSession.conf.get(BROADCAST_CONF, "false") == "true"
    return F.broadcast(df) if allowed else df
