"""Payments in detail: paid periods per benefit, development by event year, and amounts out of the ordinary."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimrecon.operators.relational import join_key_stats, pick_per_key, zero_if_null
from claimrecon.session import stage_table

MONEY = "decimal(18,2)"
TOTAL = "decimal(38,2)"
#: Amounts whose sizes differ by less than this share are first counted together.
CELL_WIDTH = 0.01
#: An outlier lies this many times the distance between the quartiles beyond the nearer one.
FAR = Decimal("1.5")


def _depth_changes(events: DataFrame, keys: list[str]) -> DataFrame:
    """Sum the ``change`` of each day per key, then add ``depth``, the periods open from that day on.

    A key has at most one row per calendar day, so the window stays small
    however many payments a benefit has.
    """
    daily = events.groupBy(*keys, "day").agg(F.sum("change").alias("change"), F.sum("opened").alias("opened"))
    so_far = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("depth", F.sum("change").over(so_far))


def double_paid_periods(paid_lines: DataFrame, manual: DataFrame, group_benefits: DataFrame) -> DataFrame:
    """Days of each benefit that were paid, paid by several payments, or left out between payments.

    A period runs from its start up to, but not including, its end.  Lines of
    one payment never repeat each other; every manual row is its own payment.
    """
    case = paid_lines.select(
        "benefit_claimed_id", F.concat(F.lit("case "), "payment_name").alias("payment"), "amount", "start_date",
        F.col("through_date").alias("end_date"),
    )
    sheets = manual.select(
        "benefit_claimed_id", F.concat(F.lit("manual "), "row_no").alias("payment"), F.col("gross").alias("amount"),
        "start_date", "end_date",
    )
    periods = case.unionByName(sheets).where((F.col("amount") > 0) & (F.col("start_date") < F.col("end_date")))
    ends = F.explode(
        F.array(
            F.struct(F.col("start_date").alias("day"), F.lit(1).alias("change")),
            F.struct(F.col("end_date").alias("day"), F.lit(-1).alias("change")),
        )
    )
    events = (
        periods.join(group_benefits.select("benefit_claimed_id"), "benefit_claimed_id", "left_semi")
        .select("benefit_claimed_id", "payment", ends.alias("_e"))
        .select("benefit_claimed_id", "payment", "_e.*", F.lit(0).alias("opened"))
    )
    # Each payment counts once a day, so first merge its own overlapping periods.
    own = _depth_changes(events, ["benefit_claimed_id", "payment"])
    first = F.row_number().over(Window.partitionBy("benefit_claimed_id", "payment").orderBy("day")) == 1
    merged = own.select(
        "benefit_claimed_id",
        "day",
        ((F.col("depth") > 0).cast("int") - (F.col("depth") > F.col("change")).cast("int")).alias("change"),
        first.cast("int").alias("opened"),
    ).where("change <> 0")
    following = F.lead("day").over(Window.partitionBy("benefit_claimed_id").orderBy("day"))
    spans = _depth_changes(merged, ["benefit_claimed_id"]).withColumn("days", F.coalesce(F.datediff(following, "day"), F.lit(0)))

    def days_where(condition: str) -> F.Column:
        return F.sum(F.when(F.expr(condition), F.col("days")).otherwise(0))

    return spans.groupBy("benefit_claimed_id").agg(
        F.sum("opened").alias("payments"),
        days_where("depth > 0").alias("paid_days"),
        days_where("depth > 1").alias("repeated_days"),
        days_where("depth = 0").alias("gap_days"),
    )


def paid_development(
    paid_lines: DataFrame, manual: DataFrame, classified: DataFrame, legacy_payments: DataFrame, legacy_claims: DataFrame
) -> DataFrame:
    """Amounts paid per claim type, year of the event and years since, with running totals.

    Payments are summed per claim and year before they look up their event, so
    a claim with many payments is one small row in the join.
    """
    case = paid_lines.select("benefit_claimed_id", "amount", F.year("processed").alias("paid_year"))
    sheets = manual.select("benefit_claimed_id", F.col("gross").alias("amount"), F.year("end_date").alias("paid_year"))
    yearly = case.unionByName(sheets).groupBy("benefit_claimed_id", "paid_year").agg(F.sum(zero_if_null("amount")).alias("paid"))
    claim_type = F.when(F.col("claim_type") == "Death", F.lit("Death with TI")).otherwise(F.col("claim_type"))
    benefits = classified.select(
        "benefit_claimed_id", claim_type.alias("claim_type"), F.year("date_of_event").alias("event_year")
    )
    key = ["member_number", "claim_type"]
    legacy_yearly = legacy_payments.groupBy(*key, F.year("processed").alias("paid_year")).agg(
        F.sum(zero_if_null("gross_amount")).alias("paid")
    )
    events = legacy_claims.groupBy(*key).agg(F.year(F.min("date_incurred")).alias("event_year"))
    columns = ["claim_type", "event_year", "paid_year", "paid"]
    every = yearly.join(benefits, "benefit_claimed_id").select(*columns).unionByName(
        legacy_yearly.join(events, key, "left").select(*columns)
    )
    cells = every.groupBy(
        "claim_type", "event_year", (F.col("paid_year") - F.col("event_year")).alias("development_year")
    ).agg(F.sum("paid").cast(TOTAL).alias("paid"))
    so_far = (
        Window.partitionBy("claim_type", "event_year")
        .orderBy(F.col("development_year").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running = F.when(F.col("development_year").isNotNull(), F.sum("paid").over(so_far).cast(TOTAL))
    return cells.withColumn("cumulative_paid", running)


def benefit_movements(before: DataFrame, after: DataFrame) -> DataFrame:
    """What changed between two benefit tables: new, gone and changed benefits.

    A benefit with several rows in a table counts with its greatest paid total.
    """

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("benefit_claimed_id", F.lit(name).alias("side"), "outcome", F.col("amount_paid_total").alias("paid"))

    def of(name: str, column: str) -> F.Column:
        return F.max(F.when(F.col("side") == name, F.col(column)))

    both = side(before, "before").unionByName(side(after, "after")).groupBy("benefit_claimed_id").agg(
        F.min("side").alias("_first"),
        F.max("side").alias("_last"),
        *[of(s, c).alias(f"{c}_{s}") for c in ("outcome", "paid") for s in ("before", "after")],
    )
    same = F.col("outcome_before").eqNullSafe(F.col("outcome_after")) & F.col("paid_before").eqNullSafe(F.col("paid_after"))
    movement = (
        F.when(F.col("_last") == "after", F.lit("New"))
        .when(F.col("_first") == "before", F.lit("Gone"))
        .when(same, F.lit("Unchanged"))
        .otherwise(F.lit("Changed"))
    )
    return both.select(
        "benefit_claimed_id", movement.alias("movement"), "outcome_before", "outcome_after", "paid_before", "paid_after"
    )


def _quartiles(payments: DataFrame, group: list[str]) -> DataFrame:
    """Exact lower and upper quartile of ``amount`` per group: the smallest amount that enough payments don't exceed.

    Amounts are first counted in cells of similar size, a few thousand at most in
    any group.  Only the cells where a quartile lies are then looked at amount by
    amount, so a group with a large share of all payments is never sorted whole.
    """
    size = F.log1p(F.abs(F.col("amount").cast("double"))) / CELL_WIDTH
    amounts = payments.groupBy(*group, "amount", F.floor(F.signum("amount") * size).alias("cell")).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy(*group).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = amounts.groupBy(*group, "cell").agg(F.sum("n").alias("in_cell")).select(
        *group,
        "cell",
        "in_cell",
        F.coalesce(F.sum("in_cell").over(earlier), F.lit(0)).alias("before"),
        F.sum("in_cell").over(Window.partitionBy(*group)).alias("total"),
    ).select("*", F.explode(F.array(F.lit(1), F.lit(3))).alias("quarters"))
    wanted = F.col("quarters") * F.col("total")
    holding = cells.where((4 * F.col("before") < wanted) & (wanted <= 4 * (F.col("before") + F.col("in_cell"))))
    keys = [*group, "cell"]
    found = join_key_stats(amounts, holding.withColumnsRenamed({k: f"_k{i}" for i, k in enumerate(keys)}), keys, "inner")
    up_to = Window.partitionBy(*keys, "quarters").orderBy("amount").rowsBetween(Window.unboundedPreceding, 0)
    enough = found.withColumn("reached", F.col("before") + F.sum("n").over(up_to)).where(4 * F.col("reached") >= wanted)

    def quartile(quarters: int) -> F.Column:
        return F.min(F.when(F.col("quarters") == quarters, F.col("amount")))

    return enough.groupBy(*[F.col(g).alias(f"_k{i}") for i, g in enumerate(group)]).agg(
        quartile(1).alias("lower_quartile"), quartile(3).alias("upper_quartile")
    )


def payment_outliers(paid_lines: DataFrame, classified: DataFrame, case_parties: DataFrame) -> DataFrame:
    """Payments far below or above the usual range of their scheme and claim type.

    The lines of one payment to one benefit are one amount.  Far means more than
    ``FAR`` times the distance between the quartiles, from the nearer one.
    """
    payments = paid_lines.groupBy("payment_name", "benefit_claimed_id").agg(F.sum("amount").cast(MONEY).alias("amount"))
    schemes = pick_per_key(case_parties.select("row_no", "case_number", "scheme"), ["case_number"]).drop("row_no")
    benefits = classified.select("benefit_claimed_id", "case_number", "claim_type").join(schemes, "case_number", "left")
    group = ["scheme", "claim_type"]
    known = stage_table(
        payments.where("amount is not null")
        .join(benefits, "benefit_claimed_id")
        .select("payment_name", "benefit_claimed_id", *group, "amount")
    )
    compared = join_key_stats(known, _quartiles(known, group), group)
    reach = (F.col("upper_quartile") - F.col("lower_quartile")) * FAR
    far = (F.col("amount") < F.col("lower_quartile") - reach) | (F.col("amount") > F.col("upper_quartile") + reach)
    return compared.where(far)
