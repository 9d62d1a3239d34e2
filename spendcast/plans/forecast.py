"""The forecast job: roll up, clean, route, forecast, shape and publish.

``SpendForecast`` builds the lazy plan of one run for one or more providers.
Its stages are attributes, so reports and checks reuse the same plan
fragments; nothing runs until an action or the publish step.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.config import ForecastConfig
from spendcast.operators.filters import provider_lines, unit_catalog
from spendcast.operators.models import fit_series
from spendcast.operators.output import actuals_with_forecast, shape_output
from spendcast.operators.rollup import monthly_spend_from_lines, monthly_spend_from_partials
from spendcast.operators.series import build_series
from spendcast.sources import forecast_table
from spendcast.sources.tables import SpendTables


class EmptyRunError(ValueError):
    """The roll-up or the unit catalog is empty, so the run must not publish."""


class SpendForecast:
    """The plan of one forecast run.

    ``providers`` are matched against the upper-cased stored provider; the
    open month ``as_of_month`` (``YYYYMM``) is left out of the roll-up.
    """

    def __init__(
        self,
        tables: SpendTables,
        as_of_month: int,
        providers: Iterable[str] = ("AWS",),
        config: ForecastConfig | None = None,
        unit_costs: DataFrame | None = None,
    ) -> None:
        self.tables = tables
        self.as_of_month = int(as_of_month)
        self.providers = tuple(sorted({p.upper() for p in providers}))
        if not self.providers:
            raise ValueError("at least one provider is required")
        self.config = config or ForecastConfig()
        self._unit_costs = unit_costs

    @classmethod
    def from_partials(
        cls,
        unit_costs: DataFrame,
        tables: SpendTables,
        as_of_month: int,
        providers: Iterable[str],
        config: ForecastConfig | None = None,
    ) -> "SpendForecast":
        """A run over sums per (csp, unit, month) kept elsewhere, such as a stream's state.

        Rows of other providers or of the open month are left out here.
        """
        wanted = sorted({p.upper() for p in providers})
        kept = unit_costs.where(
            F.col("csp").isin(wanted) & (F.col("month") != F.lit(int(as_of_month)))
        )
        return cls(tables, as_of_month, wanted, config, kept)

    @cached_property
    def lines(self) -> DataFrame:
        """Provider lines outside the open month, ``csp`` upper-cased."""
        return provider_lines(
            self.tables.chargeback.select("csp", "business_unit_id", "month", "cost"),
            self.providers,
            self.as_of_month,
        )

    @property
    def costs(self) -> DataFrame:
        """What the roll-up is made from: sums kept elsewhere, or the lines."""
        return self.lines if self._unit_costs is None else self._unit_costs

    @cached_property
    def monthly(self) -> DataFrame:
        t = self.tables
        if self._unit_costs is not None:
            return monthly_spend_from_partials(self._unit_costs, t.bu_hierarchy, t.business_units)
        return monthly_spend_from_lines(self.lines, t.bu_hierarchy, t.business_units)

    @cached_property
    def catalog(self) -> DataFrame:
        return unit_catalog(self.tables.business_units)

    @cached_property
    def series(self) -> DataFrame:
        return build_series(self.monthly)

    @cached_property
    def fitted(self) -> DataFrame:
        return fit_series(self.series, self.config)

    @cached_property
    def routed(self) -> DataFrame:
        """Fitted series of catalog units; units without spend have no series."""
        ids = self.catalog.select(F.col("bu_id").alias("_cat_id"))
        return self.fitted.join(ids, F.col("bu_id") == F.col("_cat_id"), "left_semi")

    @cached_property
    def rows(self) -> DataFrame:
        return actuals_with_forecast(self.routed)

    @cached_property
    def output(self) -> DataFrame:
        return shape_output(self.rows)


def guarded_output(run: SpendForecast) -> DataFrame:
    """The run's table rows, after checking that the roll-up and the catalog can be forecast.

    Neither may be empty, and a series has one row per month: a unit id that
    the dimension repeats would give it more. The roll-up is computed for these checks only
    where units and costs don't settle them: a total unit has spend once there is any
    cost, and no month is repeated unless a unit is.
    """
    units = run.catalog.groupBy("bu_id").agg(
        F.count(F.lit(1)).alias("rows"), F.bool_or(F.col("level") == "TOTAL").alias("total")
    )
    repeats, has_total = units.agg(F.max("rows"), F.bool_or("total")).first()
    if repeats is None:
        raise EmptyRunError("the unit catalog is empty")
    if run.costs.isEmpty() or not has_total and run.monthly.isEmpty():
        raise EmptyRunError(f"no monthly spend for {', '.join(run.providers)}")
    if repeats > 1:
        months = run.monthly.groupBy("csp", "bu_id", "month").count()
        most, unit = months.agg(F.max("count"), F.max_by("bu_id", "count")).first()
        if most > 1:
            raise ValueError(f"business unit {unit} is repeated in the unit dimension")
    return run.output


def publish(run: SpendForecast, table: str) -> DataFrame:
    """Run the job and replace its providers' rows in ``table``, a folder or a catalog table.

    Fails before writing anything when the roll-up or the catalog is empty.
    Returns the published rows as stored after the write; a provider without
    new rows keeps its stored rows, which aren't among them.
    """
    # Read again after the write; a lost block is recomputed from its lineage.
    run.monthly.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = guarded_output(run)
        forecast_table.replace_providers(rows, table)
        # A series of a catalog unit gives rows. At most one row per requested provider.
        series = run.monthly.join(run.catalog.select("bu_id"), "bu_id", "left_semi")
        published = [r["csp"] for r in series.select("csp").distinct().collect()]
    finally:
        run.monthly.unpersist()
    stored = forecast_table.read_table(rows.sparkSession, table)
    return stored.where(F.col("csp").isin(published))
