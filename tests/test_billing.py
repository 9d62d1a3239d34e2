"""Clean cost lines and late cost, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from spendcast.operators import billing
from spendcast.sources import schemas

PROVIDERS = ("AWS", "AZURE")


def line(line_id, csp, month, cost, loaded="2024-03-05 00:00:00", unit=2):
    amount = None if cost is None else Decimal(cost)
    return (line_id, csp, unit, month, amount, "Usage", "Compute", "000000000000", "r", "{}", dt.datetime.fromisoformat(loaded))


def test_every_line_is_either_usable_or_quarantined(spark, scratch):
    good = [line(1, "AWS", 202401, "1.00"), line(2, " aws ", 202412, "-3.00"), line(3, "Azure", 209901, "0.00", unit=None)]
    bad = [line(4, "OCI", 202401, "1.00"), line(5, None, 202401, "1.00"), line(6, "AWS", None, "1.00"), line(7, "AWS", 202413, "1.00"), line(8, "AWS", 202400, "1.00"), line(9, "aws", 202401, None), line(10, "AWS", 2401, "1.00"), line(11, "A WS", 202401, "1.00")]
    lines = spark.createDataFrame([*good, *bad, good[0], good[0], bad[5]], schemas.CHARGEBACK).repartition(3)
    billing.write_clean_lines(lines, f"{scratch}/clean", PROVIDERS)
    usable = billing.read_clean_lines(spark, f"{scratch}/clean")
    assert usable.schema == schemas.CHARGEBACK
    expected = [(1, "AWS", *good[0][2:]), (2, "AWS", *good[1][2:]), (3, "AZURE", *good[2][2:])]
    assert sorted(map(tuple, usable.collect())) == expected
    assert sorted(map(tuple, billing.read_clean_lines(spark, f"{scratch}/clean", usable=False).collect())) == bad
    again = billing.tag_usable(usable, PROVIDERS)
    assert sorted(tuple(r)[:-1] for r in again.collect()) == expected and again.where("not usable").count() == 0


def test_late_cost(spark):
    lines = [
        line(1, "aws", 202401, "10.00", "2024-02-01 00:00:00"),
        line(2, "AWS", 202401, "5.00", "2024-02-03 10:00:00"),  # at the very start of the run: on time
        line(3, "AWS", 202401, "4.00", "2024-02-03 10:00:01"),
        line(4, "AWS", 202401, "-1.50", "2024-09-01 00:00:00"),
        line(5, "AWS", 202401, None, "2024-09-01 00:00:00"),
        line(6, "AWS", 202402, "7.00", "2024-03-01 00:00:00"),  # first published by the rerun of March
        line(7, "AWS", 202402, "7.00", "2024-03-09 00:00:00"),
        line(8, "AWS", 202403, "7.00"),  # never published
        line(9, "GCP", 202401, "7.00"),
        line(10, None, 202401, "7.00"),
        line(11, "AWS", None, "7.00"),
    ]
    at = dt.datetime.fromisoformat
    runs = [
        (1, "aws", 202402, at("2024-02-03 10:00:00"), None, "success", None),
        (2, "AWS", 202402, at("2024-02-20 10:00:00"), None, "success", None),
        (3, "AWS", 202403, at("2024-03-02 10:00:00"), None, "failed", "out of disk"),
        (4, "AWS", 202403, at("2024-03-04 10:00:00"), None, "success", None),
        (5, "GCP", 202402, at("2024-02-03 10:00:00"), None, None, None),
    ]
    found = billing.late_line_impact(spark.createDataFrame(lines, schemas.CHARGEBACK), spark.createDataFrame(runs, schemas.FORECAST_RUNS))
    assert sorted(map(tuple, found.collect())) == [
        ("AWS", 202401, at("2024-02-03 10:00:00"), 15.0, 2.5, 3, 2.5 / 15),
        ("AWS", 202402, at("2024-03-04 10:00:00"), 7.0, 7.0, 1, 1.0),
    ]


def charge(line_id, loaded, cost="5.00", csp="AWS", account="1", resource="r", month=202401, line_type="Usage"):
    return (line_id, csp, line_id % 3, month, Decimal(cost), line_type, "Compute", account, resource, "{}", loaded)


def test_double_charges_equal_a_comparison_of_all_pairs(spark):
    start, hour, draw = dt.datetime(2024, 1, 30), dt.timedelta(hours=1), random.Random(5)
    lines = [
        charge(k, start + draw.randrange(0, 900, 12) * hour, draw.choice(["5.00", "5.01", "-5.00", "0.00"]), draw.choice(["AWS", " aws", "Azure"]),
               draw.choice(["1", "2"]), draw.choice(["r", None, "-"]), draw.choice([202401, 202402, 202413]), draw.choice(["Usage", "Fee"]))
        for k in range(500)
    ]
    lines += [charge(1000 + k, start + k * 168 * hour, "9.99") for k in range(3)]  # exactly a week apart
    key = lambda r: (r[1].strip().upper(), r[7], r[6], r[5], r[8], r[4])
    good = sorted((r for r in lines if r[4] > 0 and r[3] != 202413), key=lambda r: (r[10], r[0]))
    expected = [(a[0], b[0]) for i, a in enumerate(good) for b in good[i + 1 :] if key(a) == key(b) and b[10] - a[10] <= 168 * hour]
    found = billing.probable_double_charges(spark.createDataFrame(lines + lines[:200], schemas.CHARGEBACK), PROVIDERS).collect()
    assert sorted((r.first_line_id, r.second_line_id) for r in found) == sorted(expected)
    assert (1000, 1001) in expected and (1000, 1002) not in expected and len(expected) > 100
    by_id = {r[0]: r for r in lines}
    assert all((r.csp, r.account_id, r.resource_id, r.cost) == (key(by_id[r.first_line_id])[0], *(by_id[r.first_line_id][k] for k in (7, 8, 4))) for r in found)


def test_shared_cost_is_split_to_the_cent(spark):
    units = [(20, "Shared", False, False), (1, "All", True, False), (9, "Unallocated", False, True), *((k, str(k), None, False) for k in (2, 3, 4, 5))]
    rows = [
        *((202401, unit, cost) for unit, cost in [(20, "10.00"), (2, "1.00"), (3, "1.00"), (4, "1.00"), (9, "50.00"), (1, "50.00"), (None, "50.00"), (5, "-1.00")]),
        *((202402, unit, cost) for unit, cost in [(20, "-0.05"), (2, "3.00"), (3, "1.00")]),
        (202403, 20, "7.00"), (202403, 9, "1.00"), (202404, 2, "1.00"),
    ]
    lines = spark.createDataFrame([("AWS", month, unit, Decimal(cost)) for month, unit, cost in rows], "csp string, month int, business_unit_id long, cost decimal(18,2)")
    found = billing.shared_cost_allocation(lines, spark.createDataFrame(units, schemas.BUSINESS_UNITS), 20).collect()
    assert sorted((r.month, r.bu_id, str(r.own_cost), str(r.shared_cost), str(r.total_cost)) for r in found) == [
        (202401, 2, "1.00", "3.34", "4.34"), (202401, 3, "1.00", "3.33", "4.33"), (202401, 4, "1.00", "3.33", "4.33"),
        (202402, 2, "3.00", "-0.04", "2.96"), (202402, 3, "1.00", "-0.01", "0.99"),
        (202403, 20, "0.00", "7.00", "7.00"),
    ]
