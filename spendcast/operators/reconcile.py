"""Making forecasts of units and of their roll-ups add up, with the least change to either.

Let ``x`` be the units' own values and ``A`` the sums that make the roll-ups. The values
with the least squared distance from both levels' forecasts solve

    (1 + A'A) x = own + A' rollup

one system per month. It is solved by conjugate gradients: a step needs the residuals
summed per roll-up and handed back to the members, two joins with the hierarchy, and a few
sums over all. No matrix is built. As no eigenvalue is below 1, the residual's length
bounds the error of ``x``. A roll-up of everything is not joined but added as a sum over all.
The joins are shuffled: a broadcast would send the hierarchy through the driver in every step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.shared import kept

#: The largest length of a month's remaining residual, in units of money.
TOLERANCE = 1e-3


def _per_month(values: dict, otherwise: float = 0.0) -> Column:
    """A number for each row's month."""
    pairs = [F.lit(x) for pair in values.items() for x in pair]
    return F.coalesce(F.create_map(*pairs)[F.col("month")], F.lit(otherwise)) if pairs else F.lit(otherwise)


def _summed(values: DataFrame, members: DataFrame, name: str) -> DataFrame:
    """``name`` of the units summed per roll-up and month."""
    return values.join(members.hint("merge"), "unit").groupBy("root", "month").agg(F.sum(name).alias(name))


def _handed_down(sums: DataFrame, members: DataFrame, name: str) -> DataFrame:
    """Each unit's share in the roll-ups' values: one row per roll-up above it."""
    return sums.join(members.hint("merge"), "root").select("unit", "month", name)


def reconcile(own: DataFrame, rollups: DataFrame, members: DataFrame, everything: DataFrame) -> DataFrame:
    """Reconciled values of both levels: ``level`` (``own``, ``rollup``), ``bu_id``, ``month``, ``base`` and ``reconciled``.

    ``own`` has ``unit, month, base`` with the same months for each unit, which may be null;
    ``rollups`` and ``everything`` have ``root, month, base``, the latter for roll-ups of all
    units; ``members`` has distinct pairs ``root, unit``. A roll-up without members is 0.
    """
    members = kept(members.join(rollups.select("root").distinct(), "root", "left_semi"))
    own, rollups, everything = kept(own), kept(rollups), kept(everything)
    sums = _summed(own, members, "base").withColumnRenamed("base", "now")
    gaps = rollups.join(sums.hint("merge"), ["root", "month"], "left").select("root", "month", (F.col("base") - F.coalesce("now", F.lit(0.0))).alias("r"))
    totals = {row["month"]: row["base"] for row in own.groupBy("month").agg(F.sum("base").alias("base")).collect()}
    over = {row["month"]: (row["n"], row["base"]) for row in everything.groupBy("month").agg(F.count("*").alias("n"), F.sum("base").alias("base")).collect()}
    copies = {month: over.get(month, (0, 0.0))[0] for month in totals}  # roll-ups of everything
    missing = {month: over[month][1] - copies[month] * totals[month] for month in over if month in totals}

    # x: the solution, r: the residual, p: the direction, s: the system times p, w: the system times r.
    zero = F.lit(0.0)
    start = own.select("unit", "month", F.col("base").alias("x"), _per_month(missing).alias("r"), zero.alias("p"), zero.alias("s"))
    fed = _handed_down(gaps, members, "r").select("unit", "month", zero.alias("x"), "r", zero.alias("p"), zero.alias("s"))
    known = own.select("unit", "month").withColumn("known", F.lit(True))
    state = kept(_collected(start.unionByName(fed), known))
    length, step = {}, {}
    while True:
        spread = _handed_down(_summed(state, members, "r"), members, "r").withColumnRenamed("r", "w")
        parts = state.withColumn("w", F.col("r")).unionByName(spread, allowMissingColumns=True)
        state = kept(_collected(parts, known))
        found = state.groupBy("month").agg(F.sum(F.col("r") * F.col("r")).alias("rr"), F.sum(F.col("r") * F.col("w")).alias("rw"), F.sum("r").alias("all")).collect()
        if all(row["rr"] <= TOLERANCE**2 for row in found):
            break
        turn, ahead = {}, {}
        for row in found:
            month, rr = row["month"], row["rr"]
            rw = row["rw"] + copies[month] * row["all"] ** 2
            turn[month] = rr / length[month] if length.get(month) else 0.0
            bend = rw - turn[month] * rr / step[month] if turn[month] else rw
            ahead[month] = rr / bend if rr > 0 and bend > 0 else 0.0
            length[month] = rr if ahead[month] else 0.0
        step = ahead
        back, along = _per_month(turn), _per_month(step)
        whole = _per_month({row["month"]: copies[row["month"]] * row["all"] for row in found})
        state = state.select("unit", "month", "x", "r", (F.col("r") + back * F.col("p")).alias("p"), (F.col("w") + whole + back * F.col("s")).alias("s"))
        state = state.withColumns({"x": F.col("x") + along * F.col("p"), "r": F.col("r") - along * F.col("s")})

    solved = state.select("unit", "month", F.col("x").alias("reconciled"))
    both = own.withColumnRenamed("base", "b").join(solved.withColumnsRenamed({"unit": "_unit", "month": "_month"}).hint("merge"), F.col("unit").eqNullSafe(F.col("_unit")) & (F.col("month") == F.col("_month")))
    all_units = solved.groupBy("month").agg(F.sum("reconciled").alias("reconciled"))
    level = lambda name: F.lit(name).alias("level")
    return (
        both.select(level("own"), F.col("unit").alias("bu_id"), "month", F.col("b").alias("base"), "reconciled")
        .unionByName(rollups.join(_summed(solved, members, "reconciled").hint("merge"), ["root", "month"], "left").select(
            level("rollup"), F.col("root").alias("bu_id"), "month", "base", F.coalesce("reconciled", zero).alias("reconciled")))
        .unionByName(everything.join(all_units, "month", "left").select(
            level("rollup"), F.col("root").alias("bu_id"), "month", "base", F.coalesce("reconciled", zero).alias("reconciled")))
    )


def _collected(parts: DataFrame, known: DataFrame) -> DataFrame:
    """The parts of each unit and month added up; members of the hierarchy without a series of their own drop out."""
    values = [name for name in parts.columns if name not in ("unit", "month")]
    rows = parts.unionByName(known, allowMissingColumns=True)
    added = rows.groupBy("unit", "month").agg(*(F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in values), F.max("known").alias("known"))
    return added.where("known").drop("known")
