"""Declared schemas and key lists of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from .options import CATEGORIES, OUTPUTS

RAW_KEY = ("run_id", "source_tech", "zone_id", "year", "category")
INPUT_KEY = ("run_id", "scenario", "tech", "region", "year")
SERIES_KEY = ("run_id", "scenario", "tech", "region", "phase", "metric", "effect")

RAW_FACTS = StructType(
    [
        StructField("run_id", StringType(), False),
        StructField("source_tech", StringType(), False),
        StructField("zone_id", StringType(), False),
        StructField("year", StringType(), False),
        StructField("category", StringType(), False),
        StructField("value", DoubleType(), True),
        StructField("loaded_at", TimestampType(), False),
    ]
)

PREPARED_INPUTS = StructType(
    [StructField(c, StringType()) for c in ("run_id", "scenario", "tech", "region")]
    + [StructField("year", IntegerType())]
    + [StructField(c, DoubleType()) for c in CATEGORIES]
)

ANNUAL_IMPACTS = StructType(
    [StructField(c, StringType()) for c in SERIES_KEY]
    + [StructField("year", IntegerType()), StructField("value", DoubleType())]
)

AUDIT = StructType(
    list(PREPARED_INPUTS.fields) + [StructField(o, DoubleType()) for o in OUTPUTS]
)

RUN_CATALOG = StructType(
    [
        StructField("run_id", StringType()),
        StructField("run_path", StringType()),
        StructField("batch_path", StringType()),
        StructField("created_at", TimestampType()),
        StructField("published_at", TimestampType()),
        StructField("notes", StringType()),
    ]
)

REJECTED_RUNS = StructType(
    [
        StructField("run_id", StringType()),
        StructField("reason", StringType()),
        StructField("bad_years", ArrayType(IntegerType())),
    ]
)

VIOLATIONS = StructType(
    [
        StructField("rule", StringType()),
        StructField("table_name", StringType()),
        StructField("subject", StringType()),
    ]
)

BOOL = BooleanType()

# Columns of the configuration tables, and those that name a row.
CONFIG_COLUMNS = {
    "tech_map": "source_tech string, tech string",
    "tech_specs": "tech string, project_size double, model_name string, construction_vars array<string>, operation_vars array<string>",
    "zone_regions": "zone_id string, region string",
    "model_constants": "tech string, param string, value string, om_item boolean",
    "local_shares": "tech string, param string, low string, high string",
    "tech_outputs": "tech string, output string, phase string, metric string, effect string, scale double",
    "cost_structure": "tech string, basis string, param string, sector string, cost_share double, wage_param string",
    "impact_multipliers": "region string, sector string, metric string, effect string, multiplier double",
    "regional_values": "tech string, region string, param string, value double",
}
CONFIG_KEYS = {
    "tech_map": ("source_tech",),
    "tech_specs": ("tech",),
    "zone_regions": ("zone_id",),
    "model_constants": ("tech", "param", "om_item"),
    "local_shares": ("tech", "param"),
    "tech_outputs": ("tech", "output"),
    "cost_structure": ("tech", "param"),
    "impact_multipliers": ("region", "sector", "metric", "effect"),
    "regional_values": ("tech", "region", "param"),
}

# Columns of every table that the jobs read; times are instants, read as UTC.
TABLE_COLUMNS = CONFIG_COLUMNS | {
    "run_facts": RAW_FACTS,
    "run_catalog": RUN_CATALOG,
    "run_requests": "request_path string, requested_at timestamp",
    "run_scenarios": "run_id string, family string, case_name string",
}
