"""Declared schemas of the inputs and of the forecast table."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CHARGEBACK = StructType(
    [
        StructField("line_id", LongType()),
        StructField("csp", StringType()),
        StructField("business_unit_id", LongType()),
        StructField("month", IntegerType()),
        StructField("cost", DecimalType(18, 2)),
        StructField("line_type", StringType()),
        StructField("service", StringType()),
        StructField("account_id", StringType()),
        StructField("resource_id", StringType()),
        StructField("tags", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)

# The columns the roll-up needs; a cost source must provide at least these.
COST_COLUMNS = ("csp", "business_unit_id", "month", "cost")

BUSINESS_UNITS = StructType(
    [
        StructField("fo_business_unit_id", LongType()),
        StructField("business_unit_name", StringType()),
        StructField("is_all_bu", BooleanType()),
        StructField("is_unallocated_bu", BooleanType()),
    ]
)

BU_HIERARCHY = StructType(
    [
        StructField("root_bu_id", LongType()),
        StructField("bu_id", LongType()),
    ]
)

FORECAST_TABLE = StructType(
    [
        StructField("csp", StringType()),
        StructField("fo_business_unit_id", LongType()),
        StructField("year_month", StringType()),
        StructField("spend", DoubleType()),
        StructField("forecast_flag", BooleanType()),
    ]
)

FORECAST_RUNS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("csp", StringType()),
        StructField("open_month", IntegerType()),
        StructField("started_at", TimestampType()),
        StructField("finished_at", TimestampType()),
        StructField("status", StringType()),
        StructField("error", StringType()),
    ]
)

FORECAST_COLUMNS = tuple(f.name for f in FORECAST_TABLE.fields)
