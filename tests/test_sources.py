"""Inputs are read under their declared types or rejected."""

from __future__ import annotations

import pytest

from spendcast.sources import schemas
from spendcast.sources.tables import SchemaMismatch, conform, read_folder


def test_missing_column_is_an_error(spark):
    df = spark.createDataFrame([(1, "x")], "fo_business_unit_id bigint, business_unit_name string")
    with pytest.raises(SchemaMismatch, match="is_all_bu"):
        conform(df, schemas.BUSINESS_UNITS, "units")


def test_unreadable_type_is_an_error(spark):
    df = spark.createDataFrame([("a", "b")], "root_bu_id string, bu_id string")
    with pytest.raises(SchemaMismatch, match="root_bu_id"):
        conform(df, schemas.BU_HIERARCHY, "hierarchy")


def test_narrow_ids_and_upper_case_names_widen(spark):
    df = spark.createDataFrame([(1, 2)], "ROOT_BU_ID int, Bu_Id int")
    out = conform(df, schemas.BU_HIERARCHY, "hierarchy")
    assert out.schema == schemas.BU_HIERARCHY
    assert out.collect()[0] == (1, 2)


def test_cost_lines_keep_every_row_as_stored(spark, data_dir):
    t = read_folder(spark, f"{data_dir}/odd")
    stored = spark.read.parquet(f"{data_dir}/odd/chargeback.parquet")
    assert t.chargeback.count() == stored.count()
    assert t.chargeback.schema == schemas.CHARGEBACK
    padded = t.chargeback.where("csp <> trim(csp)").count()
    assert padded == stored.where("csp <> trim(csp)").count() > 0


def test_recommended_settings_scale_with_cores():
    from spendcast.session import recommended_conf

    small, large = recommended_conf(2), recommended_conf(4000)
    assert small["spark.sql.adaptive.enabled"] == "true"
    assert small["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(small["spark.sql.shuffle.partitions"]) == 8
    assert int(large["spark.sql.shuffle.partitions"]) == 12000
