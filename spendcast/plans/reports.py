"""Per-series views, run summaries and audits over one forecast run.

Each function takes a ``SpendForecast`` (or its tables) and returns a lazy
DataFrame. They share the run's plan fragments, so a report costs one more
projection or aggregate on the series rows, not another pass of the job.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.dates import (
    ordinal_to_date,
    parse_yyyymm,
    to_yyyymm_string,
    yyyymm_to_ordinal,
)
from spendcast.functions.numeric import positions, round_cents
from spendcast.functions.smoothing import damped_trend_sql
from spendcast.operators import rollup
from spendcast.operators.filters import (
    allocated_units,
    exclude_open_month,
    filter_provider,
    provider_key,
)
from spendcast.operators.models import add_fences, add_routes, fit_series
from spendcast.operators.output import actuals_with_forecast, explode_forecast
from spendcast.operators.series import build_series, explode_values, history_class
from spendcast.plans.forecast import SpendForecast
from spendcast.sources.tables import SpendTables

# --- per-series views -------------------------------------------------------


def catalog_with_history(run: SpendForecast) -> DataFrame:
    hist = history_class(run.series, run.config.min_long_months).select(
        F.col("bu_id").alias("_hist_id"), "is_long_history"
    )
    return run.catalog.join(hist, F.col("bu_id") == F.col("_hist_id"), "left").select(
        "bu_id",
        "business_unit_name",
        "level",
        F.coalesce(F.col("is_long_history"), F.lit(False)).alias("is_long_history"),
    )


def _holt_route(run: SpendForecast) -> DataFrame:
    return run.fitted.where(F.col("holt_route"))


def all_zero_series(run: SpendForecast) -> DataFrame:
    return run.fitted.select("csp", "bu_id", "month_count", "all_zero")


def iqr_fences(run: SpendForecast) -> DataFrame:
    return _holt_route(run).select("csp", "bu_id", "q1", "q3", "lower", "upper")


def winsorize_iqr(run: SpendForecast) -> DataFrame:
    return explode_values(
        run.fitted, "ws", "monthly_spent", "business_unit_name", keep=F.col("holt_route")
    ).select(
        "csp", "bu_id", "business_unit_name", "month", "monthly_spent"
    )


def recent_mean(run: SpendForecast) -> DataFrame:
    return _holt_route(run).select("csp", "bu_id", "recent_mean")


def mean_monthly_change(run: SpendForecast) -> DataFrame:
    return _holt_route(run).select("csp", "bu_id", "mean_change")


def last_actual(run: SpendForecast) -> DataFrame:
    return _holt_route(run).select(
        "csp", "bu_id", "last_month", F.col("last_value").alias("last_value")
    )


def linear_fit(run: SpendForecast) -> DataFrame:
    return run.fitted.where(~F.col("is_long")).select("csp", "bu_id", "n", "slope", "intercept")


def holt_damped(run: SpendForecast) -> DataFrame:
    return explode_forecast(run.fitted, "plain_forecast", keep=F.col("holt_route"))


def holt_damped_log(run: SpendForecast) -> DataFrame:
    return explode_forecast(run.fitted, "log_forecast", keep=F.col("holt_route"))


def forecast_stats(run: SpendForecast) -> DataFrame:
    return _holt_route(run).select("csp", "bu_id", "forecast_mean", "forecast_min")


def detect_collapse(run: SpendForecast) -> DataFrame:
    return _holt_route(run).select(
        "csp",
        "bu_id",
        "recent_mean",
        "forecast_mean",
        "forecast_min",
        "collapsed",
        "collapsed_aws",
    )


def forecast_floor(run: SpendForecast) -> DataFrame:
    rows = run.fitted.select(
        "csp",
        "bu_id",
        "last_ord",
        "floor",
        positions(F.when(F.col("collapsed"), F.col("floored_forecast"))).alias("_pos", "spend"),
    )
    return rows.where(F.col("_pos").isNotNull()).select(
        "csp",
        "bu_id",
        (F.col("_pos") + 1).cast("int").alias("h"),
        ordinal_to_date(F.col("last_ord") + F.col("_pos") + 1).alias("month"),
        "floor",
        "spend",
    )


def _method_rows(run: SpendForecast, methods: list[str]) -> DataFrame:
    return actuals_with_forecast(run.fitted, keep=F.col("method").isin(methods))


def forecast_long(run: SpendForecast) -> DataFrame:
    return _method_rows(run, ["holt", "holt_log"])


def forecast_linear(run: SpendForecast) -> DataFrame:
    return _method_rows(run, ["linear"])


def forecast_zero(run: SpendForecast) -> DataFrame:
    return _method_rows(run, ["zero"])


def route_series(run: SpendForecast) -> DataFrame:
    return run.routed.select(
        "csp", "bu_id", F.col("month_count").alias("m"), "n", "method"
    )


# --- guards and run summaries -----------------------------------------------


def validate_inputs(run: SpendForecast) -> DataFrame:
    """One row per run with the counts its guard depends on.

    ``ok`` is false when the roll-up or the unit catalog is empty; the job
    then stops before writing. The cost lines are read once: all counts come from
    their sums per unit and month.
    """
    units = run.tables.business_units
    sums = run.lines.groupBy("csp", "business_unit_id", "month").agg(
        F.sum("cost").alias("cost"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("cost").isNull()).alias("null_costs"),
    ).persist()
    try:
        lines, null_costs = sums.agg(F.sum("lines"), F.sum("null_costs")).first()
        monthly = rollup.monthly_spend_from_partials(sums, run.tables.bu_hierarchy, units).count()
    finally:
        sums.unpersist()
    null_total = (F.col("is_all_bu") == F.lit(True)) & F.col("fo_business_unit_id").isNull()
    ids = units.groupBy("fo_business_unit_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(null_total).alias("nulls"))
    repeated, nulls = ids.agg(F.count_if(F.col("n") > 1), F.coalesce(F.sum("nulls"), F.lit(0))).first()
    catalog = run.catalog.count()
    return units.sparkSession.createDataFrame(
        [(",".join(run.providers), lines or 0, monthly, catalog, repeated, nulls, null_costs or 0, monthly > 0 and catalog > 0)],
        "csp string, provider_rows bigint, monthly_rows bigint, catalog_rows bigint, duplicate_unit_ids bigint, "
        "null_all_bu_ids bigint, null_cost_rows bigint, ok boolean",
    )


def providers_to_forecast(chargeback: DataFrame, as_of_month: int) -> DataFrame:
    rows = exclude_open_month(chargeback, as_of_month).where(F.col("csp").isNotNull())
    return rows.groupBy(provider_key().alias("csp")).agg(
        F.count(F.lit(1)).alias("cost_rows"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )


def route_counts(run: SpendForecast) -> DataFrame:
    """Roll-up rows, routed series per method and output rows, per provider."""
    ids = run.catalog.select(F.col("bu_id").alias("_cat_id"), F.lit(True).alias("_in_catalog"))
    s = run.fitted.join(ids, F.col("bu_id") == F.col("_cat_id"), "left")
    routed = F.coalesce(F.col("_in_catalog"), F.lit(False))

    def count_method(method: str):
        return F.count_if(routed & (F.col("method") == method)).alias(method)

    return s.groupBy("csp").agg(
        F.sum("month_count").alias("monthly_rows"),
        F.count_if(routed).alias("series"),
        count_method("linear"),
        count_method("zero"),
        count_method("holt"),
        count_method("holt_log"),
        F.coalesce(
            F.sum(F.when(routed, F.col("n") + F.lit(run.config.horizon))), F.lit(0)
        )
        .cast("bigint")
        .alias("output_rows"),
    )


def preview_output(run: SpendForecast, rows: int = 5) -> DataFrame:
    """The first ``rows`` output rows by unit and month, with the total row count.

    Both come from one roll-up, so the cost lines are read once.
    """
    run.monthly.persist()
    try:
        first = run.output.orderBy("fo_business_unit_id", "year_month").limit(rows)
        # Counted from the series' lengths, so the models aren't run for it.
        total = run.routed.agg(F.sum(F.col("n") + F.lit(run.config.horizon))).first()[0]
        found = [(*row, total) for row in first.collect()]
    finally:
        run.monthly.unpersist()
    return run.monthly.sparkSession.createDataFrame(found, first.schema.add("total_rows", "long"))


def ordered_series(run: SpendForecast) -> DataFrame:
    return run.monthly.orderBy(F.col("bu_id").asc_nulls_last(), F.col("month").asc())


# --- audits and comparisons -------------------------------------------------


def forecast_variant_diff(run: SpendForecast) -> DataFrame:
    """Forecast months where the unguarded collapse rule publishes another number.

    The two rules only disagree on holt-route series whose recent mean is
    0 and whose plain forecast is low: the main rule keeps the plain
    forecast, the variant the floored log forecast. Actuals are identical.
    """
    differs = F.col("collapsed_aws") & ~F.col("collapsed")
    both = F.when(differs, F.arrays_zip("plain_forecast", "floored_forecast"))
    pairs = run.routed.select(
        "bu_id", "last_ord", positions(both).alias("_pos", "_pair")
    ).where(F.col("_pos").isNotNull()).select(
        F.col("bu_id").alias("fo_business_unit_id"),
        to_yyyymm_string(ordinal_to_date(F.col("last_ord") + F.col("_pos") + 1)).alias(
            "year_month"
        ),
        round_cents(F.col("_pair.plain_forecast")).alias("spend_main"),
        round_cents(F.col("_pair.floored_forecast")).alias("spend_aws"),
    )
    return pairs.where(F.col("spend_main") != F.col("spend_aws"))


def negative_forecast_audit(run: SpendForecast) -> DataFrame:
    rows = run.routed.select(
        "bu_id",
        "business_unit_name",
        "method",
        "last_ord",
        positions("forecast_values").alias("_pos", "_spend"),
    )
    names = run.tables.business_units.select(
        F.col("fo_business_unit_id").alias("_unit_id"),
        F.col("business_unit_name").alias("_unit_name"),
    )
    negative = rows.select(
        F.col("bu_id").alias("fo_business_unit_id"),
        to_yyyymm_string(ordinal_to_date(F.col("last_ord") + F.col("_pos") + 1)).alias(
            "year_month"
        ),
        round_cents(F.col("_spend")).alias("spend"),
        "method",
    ).where(F.col("spend") < 0)
    return negative.join(
        names, F.col("fo_business_unit_id") == F.col("_unit_id"), "left"
    ).select(
        "fo_business_unit_id",
        F.col("_unit_name").alias("business_unit_name"),
        "year_month",
        "spend",
        "method",
    )


def dormant_series(run: SpendForecast) -> DataFrame:
    """Series that ended before the month preceding the open month.

    ``past_months`` counts their forecast months that lie before the open
    month.
    """
    open_ord = yyyymm_to_ordinal(run.as_of_month)
    return run.routed.where(F.col("last_ord") < F.lit(open_ord - 1)).select(
        "csp",
        "bu_id",
        "last_month",
        "method",
        F.least(F.lit(run.config.horizon), F.lit(open_ord) - F.col("last_ord") - 1)
        .cast("int")
        .alias("past_months"),
    )


def forecast_budget_totals(run: SpendForecast) -> DataFrame:
    """Next-twelve-months budget per unit beside its last twelve cleaned actuals."""
    rounded_fc = F.transform("forecast_values", lambda v: round_cents(v))
    rounded_act = F.transform("actual_values", lambda v: round_cents(v))
    last12 = F.slice(rounded_act, F.greatest(F.col("n") - 11, F.lit(1)), 12)

    def total(arr):
        return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)

    return run.routed.select(
        F.upper("csp").alias("csp"),
        F.col("bu_id").alias("fo_business_unit_id"),
        to_yyyymm_string(ordinal_to_date(F.col("last_ord") + 1)).alias("first_forecast_month"),
        total(rounded_fc).alias("forecast_total"),
        total(last12).alias("actual_last_12"),
    )


def unattributed_spend(run: SpendForecast) -> DataFrame:
    """Per month, provider cost that reaches the total but no allocated unit.

    A unit is attributed when some distinct root above it (total roots
    excluded) is an allocated unit. Lines are summed per (unit, month)
    first, so the join sees one row per unit and month.
    """
    tables = run.tables
    pairs = rollup.root_pairs(tables.bu_hierarchy, tables.business_units)
    allocated = allocated_units(tables.business_units).select(F.col("bu_id").alias("_alloc_id"))
    attributed = (
        pairs.join(allocated, F.col("root_bu_id") == F.col("_alloc_id"), "inner")
        .select(F.col("bu_id").alias("_member_id"))
        .distinct()
        .withColumn("_attributed", F.lit(True))
    )
    per_unit = run.lines.groupBy("csp", "business_unit_id", "month").agg(
        F.sum(F.coalesce(F.col("cost"), F.lit(0).cast("decimal(18,2)"))).alias("_cost"),
        F.count(F.lit(1)).alias("_lines"),
    )
    marked = per_unit.join(
        attributed, F.col("business_unit_id") == F.col("_member_id"), "left"
    )
    unattributed = F.col("_attributed").isNull()
    return marked.groupBy("csp", "month").agg(
        F.sum("_cost").cast("double").alias("total_cost"),
        F.coalesce(F.sum(F.when(unattributed, F.col("_cost"))), F.lit(0))
        .cast("double")
        .alias("unattributed_cost"),
        F.coalesce(F.sum(F.when(unattributed, F.col("_lines"))), F.lit(0))
        .cast("bigint")
        .alias("unattributed_lines"),
    ).select(
        "csp",
        parse_yyyymm("month").alias("month"),
        "total_cost",
        "unattributed_cost",
        "unattributed_lines",
    )


def forecast_revision_diff(run: SpendForecast, stored: DataFrame) -> DataFrame:
    """Multiset difference between a provider's stored rows and a new run's rows."""
    keys = ["fo_business_unit_id", "year_month", "spend", "forecast_flag"]
    old = (
        stored.where(F.col("csp").isin(list(run.providers)))
        .groupBy("csp", *keys)
        .agg(F.count(F.lit(1)).alias("_old"))
    )
    new = run.output.groupBy("csp", *keys).agg(F.count(F.lit(1)).alias("_new"))
    cond = [old[c].eqNullSafe(new[c]) for c in ["csp", *keys]]
    joined = old.join(new, cond, "full_outer").select(
        *[F.coalesce(old[c], new[c]).alias(c) for c in keys],
        (F.coalesce(F.col("_old"), F.lit(0)) - F.coalesce(F.col("_new"), F.lit(0))).alias(
            "_diff"
        ),
    )
    return joined.where(F.col("_diff") != 0).select(
        F.when(F.col("_diff") > 0, F.lit("removed")).otherwise(F.lit("added")).alias("side"),
        *keys,
        F.abs(F.col("_diff")).cast("bigint").alias("copies"),
    )


def _backtest(run: SpendForecast, cutoff_month: int) -> DataFrame:
    """Forecast and observed spend of the months from the cutoff up to the open month."""
    cutoff, open_ord = yyyymm_to_ordinal(cutoff_month), yyyymm_to_ordinal(run.as_of_month)
    series = build_series(run.monthly, cutoff, max(open_ord - cutoff, 1))
    ids = run.catalog.select(F.col("bu_id").alias("_cat_id"))
    routed = fit_series(series, run.config).join(ids, F.col("bu_id") == F.col("_cat_id"), "left_semi")
    at = F.col("last_ord") + F.col("_pos") + 1
    rows = routed.select(
        "csp", "bu_id", "method", "last_ord", "later", positions("forecast_values").alias("_pos", "_spend")
    ).where((at >= cutoff) & (at < open_ord))
    return rows.select(
        "csp",
        F.col("bu_id").alias("fo_business_unit_id"),
        "method",
        to_yyyymm_string(ordinal_to_date(at)).alias("year_month"),
        round_cents(F.col("_spend")).alias("forecast"),
        F.get("later", at - cutoff).alias("actual"),
    ).withColumn("abs_error", F.abs(F.col("forecast") - F.col("actual")))


def backtest_forecast_error(run: SpendForecast, cutoff_month: int) -> DataFrame:
    """Error of a run that only saw months before ``cutoff_month``.

    Compares its forecasts for ``cutoff_month`` up to the month before the
    open month with the cleaned spend (negative months as 0, missing as 0)
    of the full roll-up.
    """
    return _backtest(run, cutoff_month).drop("csp", "method")


def forecast_accuracy_by_method(run: SpendForecast, cutoff_month: int) -> DataFrame:
    """Backtest error per provider and forecast method.

    ``wape`` is the summed absolute error over the summed actual spend
    (null when no spend was observed); ``mean_abs_error`` is per forecast
    month. Tells which route's forecasts miss most, and by how much.
    """
    return _backtest(run, cutoff_month).groupBy("csp", "method").agg(
        F.count_distinct("fo_business_unit_id").alias("series"),
        F.count(F.lit(1)).alias("forecast_months"),
        F.sum("forecast").alias("forecast_total"),
        F.sum("actual").alias("actual_total"),
        F.avg("abs_error").alias("mean_abs_error"),
        (F.sum("abs_error") / F.nullif(F.sum("actual"), F.lit(0.0))).alias("wape"),
    )


# The settings that ``tune_smoothing`` tries.
ALPHAS, BETAS, PHIS = (0.2, 0.4, 0.6, 0.8), (0.1, 0.3, 0.5, 0.7), (0.8, 0.9, 0.98)


def tune_smoothing(run: SpendForecast, cutoff_months: Iterable[int]) -> DataFrame:
    """How well each smoothing setting would have forecast each provider's long series.

    Every series is refitted as of each cutoff, under every combination of
    ``ALPHAS``, ``BETAS`` and ``PHIS``, and its forecasts for the twelve months
    from the cutoff are compared with what was then observed. The settings are
    rows beside each series, so all fits run in parallel.
    """
    settings = F.array(*(
        F.struct(F.lit(a).alias("alpha"), F.lit(b).alias("beta"), F.lit(p).alias("phi"))
        for a in ALPHAS for b in BETAS for p in PHIS
    ))
    cfg, compared = run.config, []
    for month in cutoff_months:
        cutoff = yyyymm_to_ordinal(month)
        series = add_fences(add_routes(build_series(run.monthly, cutoff), cfg), cfg)
        fits = series.where("holt_route").select(
            "csp", "n", "last_ord", "ws", "later", F.explode(settings).alias("s")
        ).select("csp", "n", "last_ord", "ws", "later", "s.*")
        forecast = F.expr(damped_trend_sql(
            "ws", "n", "alpha", "beta", "phi", cfg.horizon, cfg.regression_start_points
        ))
        rows = fits.select(
            "csp", "alpha", "beta", "phi", "last_ord", "later", positions(forecast).alias("_pos", "_spend")
        )
        at = F.col("last_ord") + F.col("_pos") + 1 - F.lit(cutoff)
        compared.append(rows.where(at >= 0).select(
            "csp", "alpha", "beta", "phi", F.col("_spend").alias("forecast"), F.get("later", at).alias("actual")
        ))
    return reduce(DataFrame.unionByName, compared).groupBy("csp", "alpha", "beta", "phi").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("abs_error"),
        F.sum("actual").alias("actual_total"),
    ).withColumn("wape", F.col("abs_error") / F.nullif(F.col("actual_total"), F.lit(0.0)))


def adjusted_actuals(run: SpendForecast) -> DataFrame:
    """Every unit month whose published actual differs from the bill, and why.

    Negative months (``credit``) are published as 0, and values outside a long
    series' fences are pulled in (``spike``, ``dip``).
    """
    months = run.fitted.select(
        "csp", "bu_id", "business_unit_name", "first_ord",
        positions(F.arrays_zip("raw", "actual_values")).alias("_pos", "_month"),
    ).select(
        "csp", "bu_id", "business_unit_name",
        ordinal_to_date(F.col("first_ord") + F.col("_pos")).alias("month"),
        F.col("_month.raw").alias("billed"), F.col("_month.actual_values").alias("published"),
    )
    reason = (
        F.when(F.col("billed") < 0, "credit")
        .when(F.col("billed") > F.col("published"), "spike")
        .otherwise("dip")
    )
    changed = months.withColumn("adjustment", F.col("published") - F.col("billed"))
    return changed.where(F.abs("adjustment") > 0.0001).withColumn("reason", reason)


def forecast_vs_billed(run: SpendForecast, stored: DataFrame) -> DataFrame:
    """Stored forecasts of closed months beside what was then billed.

    A forecast counts once per value, whatever the letter case of its provider
    and however often it is stored. ``variance`` above 0 is an overrun.
    """
    forecasts = stored.where(
        F.col("forecast_flag") & F.col("spend").isNotNull()
        & (F.col("year_month") < F.lit(str(run.as_of_month))) & provider_key().isin(list(run.providers))
    ).select(
        provider_key().alias("csp"), "fo_business_unit_id", "year_month", F.col("spend").alias("forecast")
    ).distinct()
    billed = run.monthly.select(
        F.col("csp").alias("_csp"), F.col("bu_id").alias("_bu_id"), to_yyyymm_string("month").alias("_month"), "monthly_spent"
    )
    names = run.tables.business_units.select(F.col("fo_business_unit_id").alias("_unit_id"), "business_unit_name")
    same = (
        (F.col("csp") == F.col("_csp")) & (F.col("fo_business_unit_id") == F.col("_bu_id"))
        & (F.col("year_month") == F.col("_month"))
    )
    rows = forecasts.join(billed, same, "left").join(names, F.col("fo_business_unit_id") == F.col("_unit_id"), "left")
    rows = rows.withColumn("billed", F.coalesce("monthly_spent", F.lit(0.0)))
    rows = rows.withColumn("variance", round_cents(F.col("billed") - F.col("forecast")))
    return rows.select(
        "csp", "fo_business_unit_id", "business_unit_name", "year_month", "forecast", "billed", "variance",
        F.when(F.col("forecast") > 0, 100 * F.col("variance") / F.col("forecast")).alias("variance_pct"),
    )


# --- line-level steps of the roll-up ------------------------------------------


def provider_cost_lines(tables: SpendTables, provider: str, as_of_month: int) -> DataFrame:
    """Lines of one provider outside the open month, all columns as stored."""
    return exclude_open_month(filter_provider(tables.chargeback, provider), as_of_month)
