"""Chains, cycles and missing pairs of small hierarchies."""

from __future__ import annotations

import random
from decimal import Decimal

from spendcast.operators.hierarchy_gaps import hierarchy_gaps, reachable

PAIRS = "root_bu_id long, bu_id long"


def all_chains(pairs):
    known = set(pairs)
    while more := {(a, d) for a, b in known for c, d in pairs if b == c} - known:
        known |= more
    return known


def closed(spark, pairs):
    return {tuple(r) for r in reachable(spark.createDataFrame(pairs, "root long, member long")).collect()}


def test_chains_of_any_length_and_cycles(spark):
    long_chain = [(k, k + 1) for k in range(40)]
    assert closed(spark, long_chain) == all_chains(long_chain)
    draw = random.Random(2)
    tangled = [(draw.randrange(14), draw.randrange(14)) for _ in range(22)]
    assert closed(spark, tangled + tangled[:5]) == all_chains(tangled)


def test_gaps_and_cycles_with_their_cost(spark):
    hierarchy = spark.createDataFrame([(1, 1), (1, 2), (2, 3), (2, 3), (2, 2), (7, 8), (8, 7)], PAIRS)
    units = spark.createDataFrame([(1,), (2,), (3,)], "fo_business_unit_id long")
    lines = spark.createDataFrame([(3, Decimal("2.50")), (3, Decimal("1.00")), (8, Decimal("4.00")), (None, Decimal("9.00"))], "business_unit_id long, cost decimal(18,2)")
    found = sorted((r.root_bu_id, r.bu_id, r.missing, r.cyclic, str(r.cost)) for r in hierarchy_gaps(hierarchy, units, lines).collect())
    assert found == [
        (1, 3, True, False, "3.50"), (3, 3, True, False, "3.50"),
        (7, 7, True, False, "0.00"), (7, 8, False, True, "4.00"), (8, 7, False, True, "0.00"), (8, 8, True, False, "4.00"),
    ]
    mended = hierarchy.union(spark.createDataFrame([r[:2] for r in found if r[2]], PAIRS))
    assert hierarchy_gaps(mended, units, lines).where("missing").count() == 0
