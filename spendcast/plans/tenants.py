"""Forecast runs for several customer tenants, each with its own tables.

A tenant's inputs live in its own catalog database (or folder) and its
forecast table in its own location; one run per tenant keeps tenants'
costs apart. The loop is over tenants, a short configuration list: each
iteration is a full distributed job.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.config import ForecastConfig
from spendcast.plans.forecast import SpendForecast, publish
from spendcast.sources.tables import read_database, read_folder


class TenantRunsFailed(RuntimeError):
    """Runs of one or more tenants failed; the message names them."""


@dataclass(frozen=True)
class Tenant:
    """Where a tenant's inputs and forecast table (a folder or a catalog table) are.

    Give either ``database`` (a catalog database with the input tables) or
    ``root`` (a folder of Parquet tables).
    """

    name: str
    forecast_table: str
    database: str | None = None
    root: str | None = None

    def tables(self, spark: SparkSession):
        if self.database is not None:
            return read_database(spark, self.database)
        if self.root is not None:
            return read_folder(spark, self.root)
        raise ValueError(f"tenant {self.name!r} has neither a database nor a folder")


def forecast_tenants(
    spark: SparkSession,
    tenants: Iterable[Tenant],
    as_of_month: int,
    providers: Iterable[str] = ("AWS",),
    config: ForecastConfig | None = None,
) -> DataFrame:
    """Publish each tenant's forecast into its own table; return all published rows.

    The result has the forecast-table columns after a ``tenant`` column. A
    tenant whose run fails keeps its table as it was, and the others still run;
    then one error names all that failed.
    """
    providers = tuple(providers)
    published, failed = [], []
    for tenant in tenants:
        try:
            run = SpendForecast(tenant.tables(spark), as_of_month, providers, config)
            rows = publish(run, tenant.forecast_table)
            published.append(rows.select(F.lit(tenant.name).alias("tenant"), "*"))
        except Exception as error:
            failed.append((tenant.name, error))
    if failed:
        text = "; ".join(f"{name}: {type(error).__name__}: {error}" for name, error in failed)
        raise TenantRunsFailed(text) from failed[0][1]
    if not published:
        raise ValueError("no tenants given")
    return reduce(DataFrame.unionByName, published)
