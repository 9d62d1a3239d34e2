"""Typed access to the cost lines, the unit dimension and the hierarchy.

Inputs are read under their declared schemas. A source column is matched by
name, ignoring case, and may be stored in a narrower type that widens
without loss (an int id read as bigint, a decimal of smaller precision with
the same scale). A missing column or any other type is an error: reading it
as null would silently change the roll-up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

from spendcast.sources import schemas


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it in an unreadable type."""


_INTEGRAL_WIDTH = {ByteType: 1, ShortType: 2, IntegerType: 4, LongType: 8}


def _widens(actual: DataType, declared: DataType) -> bool:
    a, d = type(actual), type(declared)
    if a in _INTEGRAL_WIDTH and d in _INTEGRAL_WIDTH:
        return _INTEGRAL_WIDTH[a] <= _INTEGRAL_WIDTH[d]
    if isinstance(actual, DecimalType) and isinstance(declared, DecimalType):
        return actual.scale == declared.scale and actual.precision <= declared.precision
    return False


def conform(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Select the declared columns of ``df`` under their declared types."""
    by_name = {f.name.lower(): f for f in df.schema.fields}
    columns = []
    for field in schema.fields:
        actual = by_name.get(field.name.lower())
        if actual is None:
            raise SchemaMismatch(f"{source}: column {field.name!r} is missing")
        quoted = "`" + actual.name.replace("`", "``") + "`"
        if actual.dataType != field.dataType:
            if not _widens(actual.dataType, field.dataType):
                raise SchemaMismatch(
                    f"{source}: column {field.name!r} is {actual.dataType.simpleString()}, "
                    f"declared {field.dataType.simpleString()}"
                )
            quoted = f"CAST({quoted} AS {field.dataType.simpleString()})"
        columns.append(f"{quoted} AS `{field.name}`")
    return df.selectExpr(*columns)


TABLE_SCHEMAS = {
    "chargeback": schemas.CHARGEBACK,
    "business_units": schemas.BUSINESS_UNITS,
    "bu_hierarchy": schemas.BU_HIERARCHY,
    "published_forecast": schemas.FORECAST_TABLE,
    "forecast_runs": schemas.FORECAST_RUNS,
}


class SpendTables:
    """The typed inputs of one tenant's run.

    Frames can be given directly, or loaded on first use by ``loader``
    (a function of the table name), so a query only reads the tables it
    touches.
    """

    def __init__(
        self,
        chargeback: DataFrame | None = None,
        business_units: DataFrame | None = None,
        bu_hierarchy: DataFrame | None = None,
        published_forecast: DataFrame | None = None,
        forecast_runs: DataFrame | None = None,
        *,
        loader: Callable[[str], DataFrame] | None = None,
    ) -> None:
        self._frames = {
            "chargeback": chargeback,
            "business_units": business_units,
            "bu_hierarchy": bu_hierarchy,
            "published_forecast": published_forecast,
            "forecast_runs": forecast_runs,
        }
        self._loader = loader

    def _get(self, name: str) -> DataFrame:
        frame = self._frames[name]
        if frame is None:
            if self._loader is None:
                raise ValueError(f"no {name} table was given")
            frame = self._frames[name] = self._loader(name)
        return frame

    @property
    def chargeback(self) -> DataFrame:
        return self._get("chargeback")

    @property
    def business_units(self) -> DataFrame:
        return self._get("business_units")

    @property
    def bu_hierarchy(self) -> DataFrame:
        return self._get("bu_hierarchy")

    @property
    def published_forecast(self) -> DataFrame:
        return self._get("published_forecast")

    @property
    def forecast_runs(self) -> DataFrame:
        return self._get("forecast_runs")


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return conform(spark.read.parquet(path), schema, path)


def read_folder(spark: SparkSession, root: str) -> SpendTables:
    """Tables stored as ``<root>/<table>.parquet``, each read when first used."""
    root = root.rstrip("/")
    return SpendTables(
        loader=lambda name: _read_parquet(spark, f"{root}/{name}.parquet", TABLE_SCHEMAS[name])
    )


def read_database(spark: SparkSession, database: str) -> SpendTables:
    """Tables of a tenant's catalog database, each read when first used."""

    def load(name: str) -> DataFrame:
        table = spark.read.table(f"`{database}`.`{name}`")
        return conform(table, TABLE_SCHEMAS[name], f"{database}.{name}")

    return SpendTables(loader=load)


def cost_input(tables: SpendTables) -> DataFrame:
    """The cost columns of every line, exactly as stored."""
    return tables.chargeback.select(*schemas.COST_COLUMNS)


def scan_inputs(tables: SpendTables) -> DataFrame:
    """Cost input rows, in a job that also reads the whole dimension and hierarchy.

    A missing or mistyped column of any of the three is an error, and so is a
    file that can't be read, before any cost row is returned.
    """

    def rows_read(df: DataFrame) -> Column:
        read = F.when(F.hash(*df.columns) != 0, 1)  # needs every column
        return df.select(F.count(read)).scalar()

    others = rows_read(tables.business_units) + rows_read(tables.bu_hierarchy)
    return cost_input(tables).where(others >= 0)
