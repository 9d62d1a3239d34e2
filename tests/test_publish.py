"""Publishing into the forecast table replaces exactly one provider's rows."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from spend_rows import tables
from spendcast.plans.forecast import EmptyRunError, SpendForecast, publish
from spendcast.sources import forecast_table
from test_rollup import HIERARCHY, LINES, UNITS

STORED = [
    ("AWS", 2, "202301", 1.0, False),
    ("AWS", 2, "202301", 1.0, False),
    ("aws", 7, "202302", 2.5, True),
    ("GCP", 2, "202301", 9.0, False),
    ("GCP", 2, "202301", 9.0, False),
    ("AZURE", 5, "202301", None, True),
    ("", 5, "202301", 3.0, True),
    (" A_b%*/='é", 5, "202301", 4.0, True),
]


def stored_rows(spark, path):
    rows = forecast_table.read_table(spark, path).collect()
    return sorted((tuple(r) for r in rows), key=str)


@pytest.fixture(params=["folder", "catalog"])
def table(spark, scratch, request):
    org = tables(spark, LINES, UNITS, HIERARCHY, STORED)
    path = f"{scratch}/forecast" if request.param == "folder" else f"forecast_{uuid.uuid4().hex}"
    forecast_table.create_table(org.published_forecast, path)
    return org, path


def test_publish_replaces_provider_only(spark, table):
    org, path = table
    run = SpendForecast(org, 202404)
    new_rows = sorted(tuple(r) for r in run.output.collect())
    published = publish(run, path)
    assert sorted(tuple(r) for r in published.collect()) == new_rows
    after = stored_rows(spark, path)
    others = sorted((r for r in STORED if r[0] != "AWS"), key=str)
    assert [r for r in after if r[0] != "AWS"] == others
    assert sorted(r for r in after if r[0] == "AWS") == new_rows


def test_publish_twice_is_idempotent(spark, table):
    org, path = table
    publish(SpendForecast(org, 202404), path)
    once = stored_rows(spark, path)
    publish(SpendForecast(org, 202404), path)
    assert stored_rows(spark, path) == once


def test_failed_run_leaves_table(spark, table):
    org, path = table
    before = stored_rows(spark, path)
    with pytest.raises(EmptyRunError):
        publish(SpendForecast(org, 202404, ["OCI"]), path)
    assert stored_rows(spark, path) == before


def test_publish_returns_new_rows_only(spark, table):
    org, path = table
    published = publish(SpendForecast(org, 202404, ["AWS", "AZURE"]), path)
    assert {r["csp"] for r in published.collect()} == {"AWS"}
    assert ("AZURE", 5, "202301", None, True) in stored_rows(spark, path)


def test_failed_write_leaves_table_and_raises(spark, table):
    org, path = table
    before = stored_rows(spark, path)
    stop = F.when(F.col("year_month") == "202410", F.raise_error(F.lit("stopped"))).otherwise(F.col("spend"))
    with pytest.raises(Exception, match="stopped"):
        forecast_table.replace_providers(SpendForecast(org, 202404).output.withColumn("spend", stop.cast("double")), path)
    assert stored_rows(spark, path) == before


def test_repeated_unit_ids_are_named(spark, scratch):
    org = tables(spark, LINES, [*UNITS, (2, "Eng again", False, False)], HIERARCHY, STORED)
    with pytest.raises(ValueError, match="unit 2 is repeated"):
        publish(SpendForecast(org, 202404), f"{scratch}/none")


def test_multi_provider_publish_keeps_providers_without_spend(spark, table):
    org, path = table
    publish(SpendForecast(org, 202404, ["AWS", "AZURE"]), path)
    after = stored_rows(spark, path)
    assert ("AZURE", 5, "202301", None, True) in after
    assert any(r[0] == "GCP" for r in after)


def test_runs_that_overlap_lose_no_rows(spark, scratch):
    org = tables(spark, [*LINES, *((1000 + k, csp, *rest) for k, (_, _, *rest) in enumerate(LINES) for csp in ("azure", "gcp"))], UNITS, HIERARCHY, STORED)
    name = f"forecast_{uuid.uuid4().hex}"
    forecast_table.create_table(org.published_forecast, name)
    written = Barrier(3)

    def run(provider):
        rows = SpendForecast(org, 202404, [provider]).output
        folder = forecast_table.write_version(rows, name)
        written.wait(timeout=300)  # no run switches before all have written
        forecast_table.switch_partitions(spark, name, folder)
        return [tuple(row) for row in rows.collect()]

    with ThreadPoolExecutor(3) as pool:
        new = [row for rows in pool.map(run, ["AWS", "AZURE", "GCP"]) for row in rows]
    assert {row[0] for row in new} == {"AWS", "AZURE", "GCP"}
    others = [row for row in STORED if row[0] not in ("AWS", "AZURE", "GCP")]
    assert stored_rows(spark, name) == sorted([*new, *others], key=str)


def test_a_publish_in_the_middle_of_another_stays(spark, scratch):
    org = tables(spark, LINES, UNITS, HIERARCHY, STORED)
    name = f"forecast_{uuid.uuid4().hex}"
    forecast_table.create_table(org.published_forecast, name)
    new = spark.createDataFrame([("AZURE", 6, "202401", 7.0, True), ("OCI", 6, "202401", 8.0, True)], org.published_forecast.schema)
    folder = forecast_table.write_version(SpendForecast(org, 202404).output, name)
    forecast_table.replace_providers(new, name)
    before = spark.table(name).where("csp = 'AWS'").count()
    forecast_table.switch_partitions(spark, name, folder)
    after = stored_rows(spark, name)
    assert before == 2 and ("AZURE", 6, "202401", 7.0, True) in after and ("OCI", 6, "202401", 8.0, True) in after
    assert [row for row in after if row[0] == "AWS"] == sorted(tuple(row) for row in SpendForecast(org, 202404).output.collect())


def test_replaced_folders_are_listed_and_no_longer_read(spark, scratch):
    org = tables(spark, LINES, UNITS, HIERARCHY, STORED)
    name = f"forecast_{uuid.uuid4().hex}"
    forecast_table.create_table(org.published_forecast, name)
    assert forecast_table.replaced_folders(spark, name) == []
    for _ in range(2):
        publish(SpendForecast(org, 202404), name)
    replaced = forecast_table.replaced_folders(spark, name)
    assert len(replaced) == 2 and all(folder.endswith("provider=p-AWS") for folder in replaced)
    read = {row["file"].rsplit("/", 1)[0] for row in spark.table(name).selectExpr("_metadata.file_path file").collect()}
    assert not any(folder.endswith(old.split(":", 1)[-1].lstrip("/")) for folder in read for old in replaced)
