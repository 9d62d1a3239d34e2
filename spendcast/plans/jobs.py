"""Ready-to-run queries over a folder of input tables.

Each function takes a Spark session and the folder that holds
``chargeback.parquet``, ``business_units.parquet``, ``bu_hierarchy.parquet``,
``published_forecast.parquet`` and ``forecast_runs.parquet``, and returns a lazy DataFrame. The
provider defaults to AWS and the open month to the current calendar month,
as a scheduled run would use them; pass both to reproduce a past run.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.config import DEFAULT_PROVIDERS, ForecastConfig
from spendcast.functions.dates import yyyymm_to_ordinal
from spendcast.operators import arrivals, billing, charts, cost_summaries, filters, rollup, series
from spendcast.operators.hierarchy_gaps import hierarchy_gaps as find_hierarchy_gaps
from spendcast.plans import outlook, reports
from spendcast.plans.forecast import EmptyRunError, SpendForecast, guarded_output
from spendcast.shared import shared_folder
from spendcast.sources.tables import SpendTables, read_folder
from spendcast.sources.tables import scan_inputs as scan_tables


def current_month(today: dt.date | None = None) -> int:
    """``YYYYMM`` of the month still being billed."""
    today = today or dt.date.today()
    return today.year * 100 + today.month


def _as_of(as_of_month: int | None) -> int:
    return current_month() if as_of_month is None else int(as_of_month)


def run_for(
    spark: SparkSession,
    root: str,
    provider: str = "AWS",
    as_of_month: int | None = None,
    config: ForecastConfig | None = None,
    providers: tuple[str, ...] | None = None,
) -> SpendForecast:
    """The plan of a run over the tables in ``root``."""
    return SpendForecast(
        read_folder(spark, root), _as_of(as_of_month), providers or (provider,), config
    )


# --- inputs, filters and the unit dimension ------------------------------------


def scan_inputs(spark: SparkSession, root: str) -> DataFrame:
    return scan_tables(read_folder(spark, root))


def filter_provider(spark: SparkSession, root: str, provider: str = "AWS") -> DataFrame:
    return filters.filter_provider(read_folder(spark, root).chargeback, provider)


def exclude_open_month(
    spark: SparkSession, root: str, as_of_month: int | None = None
) -> DataFrame:
    return filters.exclude_open_month(read_folder(spark, root).chargeback, _as_of(as_of_month))


def unit_subsets(spark: SparkSession, root: str) -> DataFrame:
    return filters.unit_subsets(read_folder(spark, root).business_units)


def unit_catalog(spark: SparkSession, root: str) -> DataFrame:
    return filters.unit_catalog(read_folder(spark, root).business_units)


def normalize_types(spark: SparkSession, root: str) -> DataFrame:
    return filters.normalize_types(read_folder(spark, root).chargeback)


def providers_to_forecast(
    spark: SparkSession, root: str, as_of_month: int | None = None
) -> DataFrame:
    return reports.providers_to_forecast(read_folder(spark, root).chargeback, _as_of(as_of_month))


# --- hierarchy and attribution --------------------------------------------------


def distinct_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    return rollup.distinct_hierarchy(read_folder(spark, root).bu_hierarchy)


def exclude_all_bu_roots(spark: SparkSession, root: str) -> DataFrame:
    t = read_folder(spark, root)
    return rollup.exclude_all_bu_roots(t.bu_hierarchy, t.business_units)


def _lines(t: SpendTables, provider: str, as_of_month: int | None) -> DataFrame:
    return reports.provider_cost_lines(t, provider, _as_of(as_of_month))


def attribute_to_roots(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    t = read_folder(spark, root)
    return rollup.attribute_to_roots(
        _lines(t, provider, as_of_month), t.bu_hierarchy, t.business_units
    )


def name_allocated_roots(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    t = read_folder(spark, root)
    attributed = rollup.attribute_to_roots(
        _lines(t, provider, as_of_month), t.bu_hierarchy, t.business_units
    )
    return rollup.name_allocated_roots(attributed, t.business_units)


def attribute_to_total(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    t = read_folder(spark, root)
    return rollup.attribute_to_total(_lines(t, provider, as_of_month), t.business_units)


# --- the roll-up ------------------------------------------------------------


def unit_monthly_spend(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    run = run_for(spark, root, provider, as_of_month)
    t = run.tables
    return rollup.unit_monthly_spend(
        rollup.costs_by_unit_month(run.lines), t.bu_hierarchy, t.business_units
    )


def total_monthly_spend(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    run = run_for(spark, root, provider, as_of_month)
    return rollup.total_monthly_spend(
        rollup.costs_by_unit_month(run.lines), run.tables.business_units
    )


def monthly_spend(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    return run_for(spark, root, provider, as_of_month).monthly


def monthly_spend_all_providers(
    spark: SparkSession, root: str, as_of_month: int | None = None
) -> DataFrame:
    return run_for(spark, root, as_of_month=as_of_month, providers=DEFAULT_PROVIDERS).monthly


def monthly_spend_by_service(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    t = read_folder(spark, root)
    return rollup.monthly_spend_by_service(
        t.chargeback, t.bu_hierarchy, t.business_units, (provider,), _as_of(as_of_month)
    )


def ordered_series(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    return reports.ordered_series(run_for(spark, root, provider, as_of_month))


def unattributed_spend(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    return reports.unattributed_spend(run_for(spark, root, provider, as_of_month))


def require_rows(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    """The monthly roll-up, or an error when it or the unit catalog is empty."""
    run = run_for(spark, root, provider, as_of_month)
    guarded_output(run)
    return run.monthly


def validate_inputs(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    return reports.validate_inputs(run_for(spark, root, provider, as_of_month))


# --- series preparation -------------------------------------------------------


def _series(spark, root, provider, as_of_month) -> DataFrame:
    return run_for(spark, root, provider, as_of_month).series


def month_counts(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    return series.month_counts(_series(spark, root, provider, as_of_month))


def history_class(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    run = run_for(spark, root, provider, as_of_month)
    return series.history_class(run.series, run.config.min_long_months)


def catalog_with_history(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    return reports.catalog_with_history(run_for(spark, root, provider, as_of_month))


def fill_month_gaps(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    return series.fill_month_gaps(_series(spark, root, provider, as_of_month))


def clip_negative(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    return series.clip_negative(_series(spark, root, provider, as_of_month))


def series_position(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    return series.series_position(_series(spark, root, provider, as_of_month))


def series_bounds(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    return series.series_bounds(_series(spark, root, provider, as_of_month))


def future_months(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    run = run_for(spark, root, provider, as_of_month)
    return series.future_months(run.series, run.config.horizon)


def all_zero_series(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    return reports.all_zero_series(run_for(spark, root, provider, as_of_month))


def iqr_fences(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    return reports.iqr_fences(run_for(spark, root, provider, as_of_month))


def winsorize_iqr(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    return reports.winsorize_iqr(run_for(spark, root, provider, as_of_month))


def recent_mean(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    return reports.recent_mean(run_for(spark, root, provider, as_of_month))


def mean_monthly_change(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    return reports.mean_monthly_change(run_for(spark, root, provider, as_of_month))


def last_actual(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    return reports.last_actual(run_for(spark, root, provider, as_of_month))


def linear_fit(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    return reports.linear_fit(run_for(spark, root, provider, as_of_month))


# --- models and routing -------------------------------------------------------


def holt_damped(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    return reports.holt_damped(run_for(spark, root, provider, as_of_month))


def holt_damped_log(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    return reports.holt_damped_log(run_for(spark, root, provider, as_of_month))


def forecast_stats(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    return reports.forecast_stats(run_for(spark, root, provider, as_of_month))


def detect_collapse(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    return reports.detect_collapse(run_for(spark, root, provider, as_of_month))


def forecast_floor(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    return reports.forecast_floor(run_for(spark, root, provider, as_of_month))


def forecast_long(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    return reports.forecast_long(run_for(spark, root, provider, as_of_month))


def forecast_linear(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    return reports.forecast_linear(run_for(spark, root, provider, as_of_month))


def forecast_zero(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    return reports.forecast_zero(run_for(spark, root, provider, as_of_month))


def route_series(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    return reports.route_series(run_for(spark, root, provider, as_of_month))


def actuals_with_forecast(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    return run_for(spark, root, provider, as_of_month).rows


def shape_output(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    return run_for(spark, root, provider, as_of_month).output


def spend_forecast_rows(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    """The rows a run would publish, without writing them."""
    return run_for(spark, root, provider, as_of_month).output


def spend_forecast_all_providers_rows(
    spark: SparkSession, root: str, as_of_month: int | None = None
) -> DataFrame:
    """The rows a run over every listed provider would publish, without writing them."""
    return run_for(spark, root, as_of_month=as_of_month, providers=DEFAULT_PROVIDERS).output


def spend_forecast_aws_variant_rows(
    spark: SparkSession, root: str, as_of_month: int | None = None
) -> DataFrame:
    """The rows the AWS variant of the job would publish, without writing them."""
    return run_for(
        spark, root, "AWS", as_of_month, ForecastConfig().aws_variant()
    ).output


def preview_output(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    return reports.preview_output(run_for(spark, root, provider, as_of_month))


# --- run summaries and audits -------------------------------------------------


def route_counts(spark: SparkSession, root: str, as_of_month: int | None = None) -> DataFrame:
    run = run_for(spark, root, as_of_month=as_of_month, providers=DEFAULT_PROVIDERS)
    return reports.route_counts(run)


def forecast_variant_diff(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    return reports.forecast_variant_diff(run_for(spark, root, provider, as_of_month))


def negative_forecast_audit(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    return reports.negative_forecast_audit(run_for(spark, root, provider, as_of_month))


def dormant_series(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    return reports.dormant_series(run_for(spark, root, provider, as_of_month))


def forecast_budget_totals(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    return reports.forecast_budget_totals(run_for(spark, root, provider, as_of_month))


def backtest_forecast_error(
    spark: SparkSession,
    root: str,
    provider: str = "AWS",
    as_of_month: int | None = None,
    cutoff_month: int | None = None,
) -> DataFrame:
    """Backtest on the twelve months before the open month unless ``cutoff_month`` is given."""
    run = run_for(spark, root, provider, as_of_month)
    return reports.backtest_forecast_error(run, _backtest_cutoff(run.as_of_month, cutoff_month))


def _backtest_cutoff(as_of_month: int, cutoff_month: int | None) -> int:
    if cutoff_month is not None:
        return int(cutoff_month)
    o = yyyymm_to_ordinal(as_of_month) - 12
    return (o // 12) * 100 + o % 12 + 1


def forecast_accuracy_by_method(
    spark: SparkSession,
    root: str,
    as_of_month: int | None = None,
    cutoff_month: int | None = None,
) -> DataFrame:
    """Backtest error of every provider, per forecast method."""
    run = run_for(spark, root, as_of_month=as_of_month, providers=DEFAULT_PROVIDERS)
    return reports.forecast_accuracy_by_method(
        run, _backtest_cutoff(run.as_of_month, cutoff_month)
    )


def forecast_revision_diff(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    run = run_for(spark, root, provider, as_of_month)
    return reports.forecast_revision_diff(run, run.tables.published_forecast)


def tune_smoothing(
    spark: SparkSession,
    root: str,
    as_of_month: int | None = None,
    cutoff_months: tuple[int, ...] | None = None,
) -> DataFrame:
    """Smoothing settings compared over the last three full years, or other ``cutoff_months``."""
    run = run_for(spark, root, as_of_month=as_of_month, providers=DEFAULT_PROVIDERS)
    year = run.as_of_month // 100
    cutoffs = cutoff_months or tuple((year - k) * 100 + 1 for k in (3, 2, 1))
    return reports.tune_smoothing(run, cutoffs)


def adjusted_actuals(spark: SparkSession, root: str, as_of_month: int | None = None) -> DataFrame:
    run = run_for(spark, root, as_of_month=as_of_month, providers=DEFAULT_PROVIDERS)
    return reports.adjusted_actuals(run)


def forecast_vs_billed(spark: SparkSession, root: str, as_of_month: int | None = None) -> DataFrame:
    run = run_for(spark, root, as_of_month=as_of_month, providers=DEFAULT_PROVIDERS)
    return reports.forecast_vs_billed(run, run.tables.published_forecast)


def reconciled_forecast(
    spark: SparkSession, root: str, provider: str = "AWS", as_of_month: int | None = None
) -> DataFrame:
    return outlook.reconciled_forecast(run_for(spark, root, provider, as_of_month))


def spend_level_shifts(spark: SparkSession, root: str, as_of_month: int | None = None) -> DataFrame:
    return outlook.spend_level_shifts(run_for(spark, root, as_of_month=as_of_month, providers=DEFAULT_PROVIDERS))


def forecast_intervals(
    spark: SparkSession, root: str, as_of_month: int | None = None, cutoff_months: tuple[int, ...] | None = None
) -> DataFrame:
    """Ranges for the forecasts of the open month's year and, to check them, for those of a year before."""
    run = run_for(spark, root, as_of_month=as_of_month, providers=DEFAULT_PROVIDERS)
    return outlook.forecast_intervals(run, cutoff_months or (run.as_of_month - 100, run.as_of_month))


def late_line_impact(spark: SparkSession, root: str) -> DataFrame:
    t = read_folder(spark, root)
    return billing.late_line_impact(t.chargeback, t.forecast_runs)


def bill_as_of_run(spark: SparkSession, root: str) -> DataFrame:
    t = read_folder(spark, root)
    return arrivals.bill_as_of_runs(t.chargeback, t.bu_hierarchy, t.business_units, t.forecast_runs, DEFAULT_PROVIDERS)


def probable_double_charges(spark: SparkSession, root: str) -> DataFrame:
    return billing.probable_double_charges(read_folder(spark, root).chargeback, DEFAULT_PROVIDERS)


def hierarchy_gaps(spark: SparkSession, root: str) -> DataFrame:
    t = read_folder(spark, root)
    lines = billing.usable_lines(t.chargeback, DEFAULT_PROVIDERS, "business_unit_id")
    return find_hierarchy_gaps(t.bu_hierarchy, t.business_units, lines)


def shared_cost_allocation(
    spark: SparkSession, root: str, as_of_month: int | None = None, shared_unit: int = 20
) -> DataFrame:
    """The shared platform's cost split over the units that use the cloud."""
    t = read_folder(spark, root)
    lines = billing.usable_lines(t.chargeback, DEFAULT_PROVIDERS, "business_unit_id").where(F.col("month") != _as_of(as_of_month))
    return billing.shared_cost_allocation(lines, t.business_units, shared_unit)


def suggest_missing_units(spark: SparkSession, root: str) -> DataFrame:
    t = read_folder(spark, root)
    lines = billing.usable_lines(t.chargeback, DEFAULT_PROVIDERS, "account_id", "business_unit_id")
    return billing.suggest_missing_units(lines, t.bu_hierarchy, t.business_units)


def cost_quantiles(spark: SparkSession, root: str, summaries: str | None = None) -> DataFrame:
    """Quantiles of usage costs per month and year; the monthly summaries go to a new folder, by default a shared one."""
    summaries = summaries or f"{shared_folder(spark)}/cost-summaries-{uuid.uuid4().hex}"
    lines = billing.usable_lines(read_folder(spark, root).chargeback, DEFAULT_PROVIDERS, "service", "line_type")
    cost_summaries.write_summaries(lines.where("line_type = 'Usage'"), summaries)
    return cost_summaries.cost_quantiles(spark, summaries)


# --- the stored forecast and the viewer ---------------------------------------


def _typed_stored(spark, root, provider) -> DataFrame:
    t = read_folder(spark, root)
    return charts.typed_forecast_rows(t.published_forecast, t.business_units, provider)


def forecast_with_names(spark: SparkSession, root: str, provider: str = "AWS") -> DataFrame:
    t = read_folder(spark, root)
    return charts.forecast_with_names(t.published_forecast, t.business_units, provider)


def read_forecast(spark: SparkSession, root: str, provider: str = "AWS") -> DataFrame:
    """The stored rows of ``provider`` with names; an error when it has none."""
    t = read_folder(spark, root)
    rows = charts.read_forecast(t.published_forecast, t.business_units, provider)
    if rows.isEmpty():
        raise EmptyRunError(f"no stored forecast rows for {provider.upper()}")
    return rows


def chart_series(spark: SparkSession, root: str, provider: str = "AWS") -> DataFrame:
    return charts.chart_series(_typed_stored(spark, root, provider))


def chart_bounds(spark: SparkSession, root: str, provider: str = "AWS") -> DataFrame:
    return charts.chart_bounds(_typed_stored(spark, root, provider))


def chart_index(spark: SparkSession, root: str, provider: str = "AWS") -> DataFrame:
    return charts.chart_index(_typed_stored(spark, root, provider))


def chart_labels(spark: SparkSession, root: str, provider: str = "AWS") -> DataFrame:
    return charts.chart_labels(_typed_stored(spark, root, provider))


def forecast_viewer(spark: SparkSession, root: str, provider: str = "AWS") -> DataFrame:
    """Chart rows of one provider's stored forecast; an error when it has none."""
    named = _typed_stored(spark, root, provider)
    if named.isEmpty():
        raise EmptyRunError(f"no stored forecast rows for {provider.upper()}")
    return charts.viewer_rows(named)
