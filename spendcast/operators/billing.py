"""The state of the bill itself: clean cost lines, cost that arrived late, likely double charges and shared cost."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from spendcast.functions.numbering import placed
from spendcast.operators.filters import provider_key
from spendcast.sources.schemas import CHARGEBACK


def tag_usable(lines: DataFrame, providers: Iterable[str]) -> DataFrame:
    """One row per ``line_id``, with ``usable``: whether a forecast can use the line.

    It can if the provider, trimmed and in upper case, is one of ``providers``,
    the month is a real ``YYYYMM`` and the cost is known. Usable lines have their
    provider in that form; the others keep all values as stored.
    """
    wanted = sorted({p.upper() for p in providers})
    provider, month = F.upper(F.trim("csp")), F.col("month")
    usable = (
        provider.isin(wanted)
        & month.between(100001, 999912)
        & (month % 100).between(1, 12)
        & F.col("cost").isNotNull()
    )
    once = lines.dropDuplicates(["line_id"])
    tagged = once.withColumn("usable", F.coalesce(usable, F.lit(False)))
    return tagged.withColumn("csp", F.when(F.col("usable"), provider).otherwise(F.col("csp")))


def write_clean_lines(lines: DataFrame, folder: str, providers: Iterable[str]) -> None:
    """Write the usable and the quarantined lines as two parts of ``folder``, in one pass."""
    tag_usable(lines, providers).write.partitionBy("usable").mode("errorifexists").parquet(folder)


def read_clean_lines(spark: SparkSession, folder: str, usable: bool = True) -> DataFrame:
    """The usable or the quarantined lines of a folder written by ``write_clean_lines``."""
    schema = StructType([*CHARGEBACK.fields, StructField("usable", BooleanType())])
    stored = spark.read.schema(schema).parquet(folder)
    return stored.where(F.col("usable") == F.lit(usable)).drop("usable")


def usable_lines(lines: DataFrame, providers: Iterable[str], *columns: str) -> DataFrame:
    """The usable lines with only some columns, so that no others are shuffled to find copies."""
    needed = dict.fromkeys(["line_id", "csp", "month", "cost", *columns])
    return tag_usable(lines.select(*needed), providers).where("usable").drop("usable")


#: What two lines of one charge have in common.
CHARGE = ("csp", "account_id", "service", "line_type", "resource_id", "cost")


def probable_double_charges(lines: DataFrame, providers: Iterable[str], days: int = 7) -> DataFrame:
    """Pairs of different lines with an equal charge that were loaded at most ``days`` apart.

    ``first_line_id`` is the line loaded earlier, at equal times the one with the lower id.

    Only a digest of the charge, the id and the time are shuffled. Time is cut into periods
    of that many days; the later line of a pair is in the earlier one's period or in the
    next. So an account with very many lines is spread by charge and period.
    """
    wanted = sorted({p.upper() for p in providers})
    month = F.col("month")
    charges = lines.withColumn("csp", F.upper(F.trim("csp"))).where(
        F.col("csp").isin(wanted) & (F.col("cost") > 0) & month.between(100001, 999912) & (month % 100).between(1, 12)
    )
    text = [F.col(name).cast("string") for name in CHARGE]
    digest = F.unhex(F.md5(F.concat(*(F.coalesce(F.concat(F.length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in text))))
    at = F.unix_micros("loaded_at")
    length = days * 86_400_000_000
    each = charges.select(digest.alias("charge"), "line_id", at.alias("at"), F.floor(at / length).alias("period")).distinct()
    earlier = each.select("charge", F.col("line_id").alias("first_line_id"), F.col("at").alias("first_at"), F.explode(F.array(F.col("period"), F.col("period") + 1)).alias("period"))
    later = each.withColumnsRenamed({"line_id": "second_line_id", "at": "second_at"})
    in_order = F.struct("first_at", "first_line_id") < F.struct(F.col("second_at"), F.col("second_line_id"))
    pairs = earlier.join(later, ["charge", "period"]).where(in_order & (F.col("second_at") - F.col("first_at") <= length))
    pairs = pairs.select("first_line_id", "second_line_id")
    about = charges.select(F.col("line_id").alias("first_line_id"), "csp", "account_id", "service", "resource_id", "cost")
    # Copies of a line are equal.
    return pairs.join(about, "first_line_id").dropDuplicates(["first_line_id", "second_line_id"]).select(
        "first_line_id", "second_line_id", "csp", "account_id", "service", "resource_id", "cost"
    )


def shared_cost_allocation(lines: DataFrame, units: DataFrame, shared_unit: int) -> DataFrame:
    """The cost of ``shared_unit`` split over the units that have cost of their own, per provider and month.

    ``lines`` are clean cost lines without the open month. Shares are in proportion to
    ``own_cost`` and in whole cents: they are rounded down, and the cents left go to the largest
    remainders, one each, ties to the lower id, so they add up exactly. A credit is
    split like a cost. Recipients are allocated units other than totals; if there are none, the
    shared unit keeps its cost.
    """
    cents = lambda name: (F.col(name) * 100).cast("decimal(19,0)")
    sums = lines.groupBy("csp", "month", F.col("business_unit_id").alias("bu_id")).agg(F.sum("cost").cast("decimal(28,2)").alias("own_cost"))
    pools = sums.where(F.col("bu_id") == shared_unit).select("csp", "month", F.col("own_cost").alias("pool"))
    allowed = units.where((F.col("is_unallocated_bu") == F.lit(False)) & ~F.coalesce("is_all_bu", F.lit(False))).select(F.col("fo_business_unit_id").alias("bu_id"))
    own = sums.where((F.col("own_cost") > 0) & (F.col("bu_id") != shared_unit)).join(allowed, "bu_id", "left_semi")
    whole = own.groupBy("csp", "month").agg(F.sum("own_cost").cast("decimal(28,2)").alias("all_costs"))
    parts = own.join(pools.join(whole, ["csp", "month"]), ["csp", "month"])
    parts = parts.withColumn("product", (F.abs(cents("pool")) * cents("own_cost")).cast("decimal(38,0)")).withColumns({
        "share": F.expr("product div cast(all_costs * 100 as decimal(19,0))"), "rest": F.col("product") % cents("all_costs"),
    })
    given = parts.groupBy("csp", "month").agg(F.sum("share").alias("given"))
    ranked = placed(parts.withColumn("bill", F.concat_ws(" ", "csp", "month")), "bill", [F.desc("rest"), F.col("bu_id")]).join(given, ["csp", "month"])
    left = F.abs(cents("pool")) - F.col("given")
    share = (F.col("share") + (F.col("place") < left).cast("int")) * F.signum("pool").cast("int")
    split = ranked.select("csp", "month", "bu_id", "own_cost", (share.cast("decimal(26,0)") / 100).cast("decimal(28,2)").alias("shared_cost"))
    unsplit = pools.join(whole, ["csp", "month"], "left_anti").select(
        "csp", "month", F.lit(shared_unit).cast("bigint").alias("bu_id"), F.lit(0).cast("decimal(28,2)").alias("own_cost"), F.col("pool").alias("shared_cost")
    )
    return split.unionByName(unsplit).withColumn("total_cost", (F.col("own_cost") + F.col("shared_cost")).cast("decimal(28,2)"))


def suggest_missing_units(lines: DataFrame, hierarchy: DataFrame, units: DataFrame) -> DataFrame:
    """A unit for every line that has none in the hierarchy: the one with the most other lines of its account.

    ``lines`` are clean cost lines. A line without a unit, with one that the hierarchy doesn't
    know, or with a bucket of unallocated spend gets ``suggested_bu_id``, ties to the lower id, the number
    of lines that speak for it and their share of the account's lines that have a unit.
    """
    members = hierarchy.select(F.col("bu_id").alias("business_unit_id")).distinct()
    buckets = units.where("is_unallocated_bu").select(F.col("fo_business_unit_id").alias("business_unit_id"))
    known = members.join(buckets, "business_unit_id", "left_anti")
    account = ["csp", "account_id"]
    votes = lines.groupBy(*account, "business_unit_id").agg(F.count(F.lit(1)).alias("n")).join(known, "business_unit_id", "left_semi")
    best = F.max(F.struct("n", (-F.col("business_unit_id")).alias("id"))).alias("best")
    accounts = votes.groupBy(*account).agg(best, F.sum("n").alias("all_lines"))
    return lines.join(known, "business_unit_id", "left_anti").join(accounts, account, "left").select(
        "line_id", *account, "business_unit_id", "month", "cost", (-F.col("best.id")).alias("suggested_bu_id"),
        F.coalesce("best.n", F.lit(0)).alias("evidence_lines"), (F.col("best.n") / F.col("all_lines")).alias("confidence"),
    )


def late_line_impact(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Per provider and month, the cost that arrived after the month's first forecast was published.

    A month is first published by the earliest successful run whose open month
    lies after it. Copies of a line count each time and a null cost as 0, as in the
    roll-up's sums.
    """
    costs = lines.select(provider_key().alias("csp"), "month", "cost", "loaded_at").where(
        F.col("csp").isNotNull() & F.col("month").isNotNull()
    )
    # One row per provider and open month, whatever the number of reruns.
    starts = (
        runs.where(F.col("status") == "success")
        .groupBy(provider_key().alias("_csp"), "open_month")
        .agg(F.min("started_at").alias("started_at"))
    )
    months = costs.select("csp", "month").distinct()
    published = (
        months.join(starts, (F.col("csp") == F.col("_csp")) & (F.col("open_month") > F.col("month")))
        .groupBy("csp", "month")
        .agg(F.min("started_at").alias("published_at"))
    )
    late = F.col("loaded_at") > F.col("published_at")
    cost, nothing = F.coalesce("cost", F.lit(0)), F.lit(0).cast("decimal(18,2)")
    sums = costs.join(published, ["csp", "month"]).groupBy("csp", "month", "published_at").agg(
        F.sum(F.when(late, nothing).otherwise(cost)).cast("double").alias("on_time_cost"),
        F.sum(F.when(late, cost).otherwise(nothing)).cast("double").alias("late_cost"),
        F.count_if(late).alias("late_lines"),
    )
    return sums.withColumn("late_share", F.col("late_cost") / F.nullif(F.col("on_time_cost"), F.lit(0.0)))
