"""Run summaries and audits, checked against laws and brute-force recomputation."""

from __future__ import annotations

from collections import Counter

import pytest

from compare import assert_same_rows
from spendcast.config import DEFAULT_PROVIDERS, ForecastConfig
from spendcast.functions.dates import yyyymm_to_ordinal
from spendcast.plans import jobs, reports
from spendcast.plans.forecast import SpendForecast
from spendcast.sources.tables import SpendTables, read_folder

AS_OF = 202701


@pytest.fixture(scope="module")
def sf_dir(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def run(spark, sf_dir) -> SpendForecast:
    return SpendForecast(read_folder(spark, sf_dir), AS_OF)


@pytest.fixture(scope="module")
def output(run):
    return [r.asDict() for r in run.output.collect()]


def test_route_counts_laws(spark, sf_dir):
    counts = {r["csp"]: r for r in jobs.route_counts(spark, sf_dir, AS_OF).collect()}
    assert set(counts) <= set(DEFAULT_PROVIDERS) and "AWS" in counts
    for csp, r in counts.items():
        assert r["linear"] + r["zero"] + r["holt"] + r["holt_log"] == r["series"]
        one = SpendForecast(read_folder(spark, sf_dir), AS_OF, [csp])
        assert r["monthly_rows"] == one.monthly.count()
        assert r["output_rows"] == one.output.count()


def test_variant_diff_matches_both_outputs(spark, sf_dir, run, output):
    variant = SpendForecast(
        read_folder(spark, sf_dir), AS_OF, config=run.config.aws_variant()
    ).output.collect()
    main = {(r["fo_business_unit_id"], r["year_month"]): r["spend"] for r in output}
    aws = {(r["fo_business_unit_id"], r["year_month"]): r["spend"] for r in variant}
    assert main.keys() == aws.keys()
    expected = [(k[0], k[1], main[k], aws[k]) for k in main if main[k] != aws[k]]
    actual = [tuple(r) for r in reports.forecast_variant_diff(run).collect()]
    assert_same_rows(actual, expected)
    assert all(r[3] >= 0 for r in actual)


def test_revision_diff_is_a_multiset_difference(run, output):
    stored = run.tables.published_forecast
    old = Counter(tuple(r)[1:] for r in stored.where("csp = 'AWS'").collect())
    new = Counter(
        (r["fo_business_unit_id"], r["year_month"], r["spend"], r["forecast_flag"])
        for r in output
    )
    expected = [("removed", *k, c) for k, c in (old - new).items()]
    expected += [("added", *k, c) for k, c in (new - old).items()]
    actual = [tuple(r) for r in reports.forecast_revision_diff(run, stored).collect()]
    assert_same_rows(actual, expected)


def test_negative_audit_only_holt(run, output):
    audit = reports.negative_forecast_audit(run).collect()
    negatives = [r for r in output if r["forecast_flag"] and r["spend"] < 0]
    assert len(audit) == len(negatives)
    assert {r["method"] for r in audit} <= {"holt"}


def test_budget_totals_from_output(run, output):
    by_unit = {}
    for r in output:
        by_unit.setdefault(r["fo_business_unit_id"], []).append(r)
    expected = []
    for unit, rows in by_unit.items():
        rows.sort(key=lambda r: r["year_month"])
        fc = [r for r in rows if r["forecast_flag"]]
        act = [r for r in rows if not r["forecast_flag"]]
        expected.append(
            (
                "AWS",
                unit,
                fc[0]["year_month"],
                sum(r["spend"] for r in fc),
                sum(r["spend"] for r in act[-12:]),
            )
        )
    actual = [tuple(r) for r in reports.forecast_budget_totals(run).collect()]
    assert_same_rows(actual, expected, abs_tol=1e-6)


def test_dormant_series_past_months(run, output):
    open_ord = yyyymm_to_ordinal(AS_OF)
    rows = reports.dormant_series(run).collect()
    assert rows
    for r in rows:
        last_ord = r["last_month"].year * 12 + r["last_month"].month - 1
        assert last_ord < open_ord - 1
        past = [
            o for o in output
            if o["fo_business_unit_id"] == r["bu_id"]
            and o["forecast_flag"]
            and yyyymm_to_ordinal(int(o["year_month"])) < open_ord
        ]
        assert r["past_months"] == len(past)


def test_preview_output(run, output):
    rows = [r.asDict() for r in reports.preview_output(run).collect()]
    first = sorted(output, key=lambda r: (r["fo_business_unit_id"], r["year_month"]))[:5]
    assert [r["year_month"] for r in rows] == [r["year_month"] for r in first]
    assert {r["total_rows"] for r in rows} == {len(output)}


def test_validate_inputs(run):
    row = reports.validate_inputs(run).collect()[0]
    lines = run.tables.chargeback.collect()
    provider = [
        r for r in lines
        if r["csp"] is not None and r["csp"].upper() == "AWS"
        and r["month"] is not None and r["month"] != AS_OF
    ]
    assert row["provider_rows"] == len(provider)
    assert row["null_cost_rows"] == sum(r["cost"] is None for r in provider)
    assert row["monthly_rows"] == run.monthly.count()
    assert row["catalog_rows"] == run.catalog.count()
    assert row["duplicate_unit_ids"] == 0 and row["ok"] is True


def test_backtest_errors(spark, sf_dir, run):
    rows = jobs.backtest_forecast_error(spark, sf_dir, "AWS", AS_OF).collect()
    assert rows
    actual = {
        (r["bu_id"], r["month"].strftime("%Y%m")): max(0.0, r["monthly_spent"] or 0.0)
        for r in run.monthly.collect()
    }
    for r in rows:
        assert "202601" <= r["year_month"] <= "202612"
        expected = actual.get((r["fo_business_unit_id"], r["year_month"]), 0.0)
        assert r["actual"] == pytest.approx(expected)
        assert r["abs_error"] == pytest.approx(abs(r["forecast"] - r["actual"]))


def test_output_has_consecutive_months_per_series(run, output):
    series = {r["bu_id"]: r for r in reports.route_series(run).collect()}
    by_unit = {}
    for r in output:
        by_unit.setdefault(r["fo_business_unit_id"], []).append(yyyymm_to_ordinal(int(r["year_month"])))
    assert set(by_unit) == set(series)
    for unit, months in by_unit.items():
        months.sort()
        assert months == list(range(months[0], months[0] + len(months)))
        assert len(months) == series[unit]["n"] + 12


def test_tuning_compares_every_setting_on_the_same_months(spark, sf_dir):
    rows = jobs.tune_smoothing(spark, sf_dir, AS_OF, (202601,)).collect()
    by_provider = {}
    for r in rows:
        by_provider.setdefault(r["csp"], []).append(r)
    assert all(len(settings) == 48 for settings in by_provider.values())
    assert all(len({(r["forecasts"], round(r["actual_total"], 4)) for r in settings}) == 1 for settings in by_provider.values())
    # One setting by the ordinary path: a run that knows earlier lines only.
    tables = read_folder(spark, sf_dir)
    actual = {(r["bu_id"], r["month"]): max(0.0, r["monthly_spent"] or 0.0) for r in SpendForecast(tables, AS_OF).monthly.collect()}
    earlier = SpendTables(tables.chargeback.where("month < 202601"), tables.business_units, tables.bu_hierarchy)
    run = SpendForecast(earlier, AS_OF, config=ForecastConfig(alpha=0.4, beta=0.7, phi=0.98))
    errors = [abs(r["forecast"] - actual.get((r["bu_id"], r["month"]), 0.0)) for r in reports.holt_damped(run).collect() if r["month"].year == 2026]
    one = next(r for r in by_provider["AWS"] if (r["alpha"], r["beta"], r["phi"]) == (0.4, 0.7, 0.98))
    assert one["forecasts"] == len(errors) and one["abs_error"] == pytest.approx(sum(errors))


def test_accuracy_by_method_sums_backtest(spark, sf_dir):
    run = SpendForecast(read_folder(spark, sf_dir), AS_OF, DEFAULT_PROVIDERS)
    summary = reports.forecast_accuracy_by_method(run, 202601).collect()
    errors = reports.backtest_forecast_error(run, 202601).collect()
    assert sum(r["forecast_months"] for r in summary) == len(errors)
    assert sum(r["mean_abs_error"] * r["forecast_months"] for r in summary) == pytest.approx(
        sum(r["abs_error"] for r in errors)
    )
    assert {r["method"] for r in summary} <= {"linear", "zero", "holt", "holt_log"}


def test_service_split_adds_up_to_monthly_spend(spark, sf_dir, run):
    split = jobs.monthly_spend_by_service(spark, sf_dir, "AWS", AS_OF).collect()
    totals = {}
    for r in split:
        key = (r["bu_id"], r["month"])
        value = r["monthly_spent"]
        previous = totals.get(key)
        if value is None:
            totals[key] = previous
        else:
            totals[key] = value if previous is None else previous + value
    monthly = {(r["bu_id"], r["month"]): r["monthly_spent"] for r in run.monthly.collect()}
    assert totals.keys() == monthly.keys()
    for key, value in monthly.items():
        if value is None:
            assert totals[key] is None
        else:
            assert totals[key] == pytest.approx(value, abs=1e-6)
