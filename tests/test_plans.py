"""Physical plans: JVM-only expressions, one pass over the cost lines, pushdown."""

from __future__ import annotations

import re

import pytest

from spendcast.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

LAZY_QUERIES = [
    "monthly_spend",
    "monthly_spend_all_providers",
    "shape_output",
    "route_counts",
    "forecast_long",
    "detect_collapse",
    "forecast_variant_diff",
    "unattributed_spend",
    "forecast_revision_diff",
    "forecast_budget_totals",
    "chart_index",
    "backtest_forecast_error",
]


@pytest.fixture(scope="module")
def sf_dir(data_dir) -> str:
    return f"{data_dir}/sf0.01"


def final_plan(df) -> str:
    """The adaptive plan as it ran: collected through the frame's own execution."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("\n+- == Initial Plan ==")[0]


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_python_evaluation(spark, sf_dir, name):
    plan = getattr(jobs, name)(spark, sf_dir, as_of_month=202701) if name not in (
        "chart_index",
    ) else jobs.chart_index(spark, sf_dir)
    text = final_plan(plan)
    assert not any(node in text for node in PYTHON_NODES)


ONE_SCAN = ["monthly_spend", "monthly_spend_by_service", "backtest_forecast_error", "adjusted_actuals"]


@pytest.mark.parametrize("name", ONE_SCAN)
def test_cost_lines_are_shuffled_once(spark, sf_dir, name):
    text = final_plan(getattr(jobs, name)(spark, sf_dir, as_of_month=202701))
    assert "ReusedExchange" in text
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "chargeback" in line]
    assert len(scans) == 1


def test_scan_reads_the_dimension_and_the_hierarchy(spark, sf_dir):
    text = final_plan(jobs.scan_inputs(spark, sf_dir))
    scans = [set(re.findall(r"(\w+)#", columns)) for columns in re.findall(r"FileScan parquet \[(.*?)\]", text)]
    assert {"fo_business_unit_id", "business_unit_name", "is_all_bu", "is_unallocated_bu"} in scans
    assert {"root_bu_id", "bu_id"} in scans


def test_scan_prunes_columns_and_pushes_the_month_filter(spark, sf_dir):
    df = jobs.monthly_spend(spark, sf_dir, as_of_month=202701)
    text = df._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in text.splitlines() if "chargeback" in line and "FileScan" in line)
    assert "Not(EqualTo(month,202701))" in scan
    assert "ReadSchema: struct<csp:string,business_unit_id:bigint,month:int,cost:decimal(18,2)>" in scan


def test_series_stage_needs_one_shuffle_of_monthly_rows(spark, sf_dir):
    text = final_plan(jobs.shape_output(spark, sf_dir, as_of_month=202701))
    assert "ObjectHashAggregate" in text
    assert "Window" not in text


def count_jobs(spark, df) -> int:
    sc = spark.sparkContext
    group = f"count-{id(df)}"
    sc.setJobGroup(group, "job count")
    try:
        df.write.format("noop").mode("overwrite").save()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group))


def test_job_count_does_not_grow_with_series(spark, data_dir):
    small = jobs.shape_output(spark, f"{data_dir}/sf0.001", as_of_month=202701)
    large = jobs.shape_output(spark, f"{data_dir}/sf0.1", as_of_month=202701)
    small_series = jobs.route_series(spark, f"{data_dir}/sf0.001", as_of_month=202701).count()
    large_series = jobs.route_series(spark, f"{data_dir}/sf0.1", as_of_month=202701).count()
    assert large_series > 5 * small_series
    assert count_jobs(spark, large) <= count_jobs(spark, small) + 2
