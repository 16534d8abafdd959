"""Audits and register reports: date validation, scoping and summaries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimrecon.functions.dates import date_parse_fails, sql_parse_date, sql_parse_serial_date
from claimrecon.params import MANUAL_SHEETS
from claimrecon.plans.bind import case_outcome_label
from claimrecon.plans.legacy import feed_rows
from claimrecon.sources.schemas import DATE_TEXT_COLUMNS
from claimrecon.sources.tables import Extracts


def date_parse_failures(ext: Extracts, tables: Sequence[str] | None = None) -> DataFrame:
    """Every date text of the raw extracts that is present but not a date.

    One pass per table: the failing (column, value) pairs of a row are
    collected into an array and exploded, so no table is scanned per column.
    Only failures are shuffled, to count rows delivered twice once.
    Manual payment sheets may hold serial day numbers in ``start`` and ``end``.
    """
    parts = []
    for table in tables or DATE_TEXT_COLUMNS:
        needed = ["row_no", *DATE_TEXT_COLUMNS[table]] + (["source"] if table == "payment_extracts" else [])
        rows = ext[table].select(*needed)
        checks = []
        for column in DATE_TEXT_COLUMNS[table]:
            fails = date_parse_fails(column)
            if table == "payment_extracts" and column in ("start", "end"):
                sheet = F.col("source").isin(*MANUAL_SHEETS)
                fails = F.when(sheet, date_parse_fails(column, serial=True)).otherwise(fails)
            checks.append(F.when(fails, F.struct(F.lit(column).alias("column_name"), F.col(column).alias("value"))))
        found = rows.select("row_no", F.explode(F.array_compact(F.array(*checks))).alias("_f"))
        parts.append(
            found.select(
                F.lit(table).alias("table_name"),
                F.col("_f.column_name").alias("column_name"),
                "row_no",
                F.col("_f.value").alias("value"),
            ).distinct()
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scheme_scoped_register(register: DataFrame, schemes: Sequence[str]) -> DataFrame:
    """Register rows of the listed schemes (exact scheme number; nulls dropped)."""
    return register.where(F.col("scheme_number").isin(*schemes))


def recent_or_undecided_claims(register: DataFrame, period_end: dt.date, years: int = 5) -> DataFrame:
    """Register claims decided within ``years`` of ``period_end``, or still undecided."""
    since = F.add_months(F.lit(period_end), -12 * years)
    return register.where(
        (F.col("decision_date") >= since) | F.col("outcome").isin("Under Assessment", "Needs Investigation")
    )


def scheme_claim_summary(register: DataFrame) -> DataFrame:
    """Claims, total benefit amount and total paid per (scheme, outcome); nulls are groups."""
    return register.groupBy("scheme_number", "outcome").agg(
        F.count(F.lit(1)).alias("claims"),
        F.coalesce(F.sum("benefit_amount"), F.lit(0)).cast("decimal(38,6)").alias("benefit_total"),
        F.coalesce(F.sum("amount_paid"), F.lit(0)).cast("decimal(38,2)").alias("paid_total"),
    )


def register_double_entries(register: DataFrame) -> DataFrame:
    """Claims that the register holds twice: as an unlinked legacy claim and as a case benefit.

    The pair shares the claim type, and the benefit names the legacy member.
    """
    legacy = register.where(F.col("member_number").isNotNull() & F.col("bcid").isNull()).select(
        "member_number", "claim_type", F.col("date_of_event").alias("legacy_event_date"), F.col("amount_paid").alias("legacy_paid")
    )
    case = register.where(F.col("member_number").isNull()).select(
        F.col("legacy_claim_number_cv").alias("member_number"), "claim_type", "bcid",
        F.col("date_of_event").alias("case_event_date"), F.col("amount_paid").alias("case_paid"),
    )
    gap = F.abs(F.datediff("legacy_event_date", "case_event_date"))
    return legacy.join(case, ["member_number", "claim_type"]).select(
        "member_number", "claim_type", "bcid", "legacy_event_date", "case_event_date", gap.alias("event_gap_days"),
        "legacy_paid", "case_paid",
    )


def with_member_particulars(register: DataFrame, particulars: DataFrame) -> DataFrame:
    """Add each member's state, category and salary as they were on the day of the event.

    The latest record up to that day applies, with its nulls; of records with
    the same date, the last delivered.
    """
    text = F.trim(F.coalesce("member_number", "legacy_claim_number_cv"))
    member = F.when(text.rlike(r"^[0-9]+$"), text.try_cast("long"))
    keyed = register.withColumn("_member", member)
    events = keyed.where(F.col("_member").isNotNull() & F.col("date_of_event").isNotNull()).select(
        "_member", F.col("date_of_event").alias("_event")
    ).distinct()
    record = F.struct("effective_date", "row_no", "state_of_residence", "member_category", "annual_salary")
    latest = (
        events.join(particulars, (F.col("_member") == particulars["member_number"]) & (F.col("effective_date") <= F.col("_event")))
        .groupBy(F.col("_member").alias("_m"), "_event")
        .agg(F.max(record).alias("_r"))
    )
    return keyed.join(latest, (F.col("_member") == F.col("_m")) & (F.col("date_of_event") == F.col("_event")), "left").select(
        *register.columns,
        F.col("_r.state_of_residence").alias("state_of_residence"),
        F.col("_r.member_category").alias("member_category"),
        F.col("_r.annual_salary").alias("salary_at_date_of_claim"),
    )


def decision_time_curve(register: DataFrame, end: dt.date) -> DataFrame:
    """Estimated share of claims still undecided after each number of days, per claim type.

    A claim without a decision by ``end`` is watched until it closes or ``end``
    comes, and counts as waiting up to then: leaving it out would make decisions
    look faster than they are.  Claims are summed per day before the running
    totals, so a claim type has one row for each length of wait.
    """
    decided = F.coalesce(F.col("decision_date") <= F.lit(end), F.lit(False))
    until = F.when(decided, F.col("decision_date")).otherwise(F.least("closed_date", F.lit(end)))
    waits = register.select("claim_type", F.datediff(until, "date_notified").alias("days"), decided.alias("decided"))
    daily = waits.where("days >= 0").groupBy("claim_type", "days").agg(
        F.count("*").alias("claims"), F.count_if("decided").alias("decided")
    )
    at_least = Window.partitionBy("claim_type").orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.partitionBy("claim_type").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    waiting = daily.withColumn("waiting", F.sum("claims").over(at_least)).where("decided > 0")
    left = F.product(1 - F.col("decided") / F.col("waiting")).over(so_far)
    return waiting.select("claim_type", "days", "waiting", "decided", left.alias("undecided_share"))


def regulator_return_check(feed_claims: DataFrame, register: DataFrame) -> DataFrame:
    """Claims reported to the regulator beside the register's: missing there, different or equal.

    A reported value that is null says nothing and so never differs.  Register
    rows without a legacy member number go by the one that their case names.
    """
    reported = None
    for feed in ("submission", "return"):
        rows = feed_rows(feed_claims, feed).select(
            "row_no", F.lit(feed).alias("feed"), "member_number", "claim_type",
            case_outcome_label(F.col("outcome")).alias("reported_outcome"),
            F.col("event_date").alias("reported_event_date"), F.col("amount_paid").alias("reported_paid"),
        )
        reported = rows if reported is None else reported.unionByName(rows)
    member = F.trim(F.coalesce("member_number", "legacy_claim_number_cv")).try_cast("bigint")
    held = register.select(
        member.alias("_member"), F.col("claim_type").alias("_type"), "bcid", F.col("outcome").alias("register_outcome"),
        F.col("date_of_event").alias("register_event_date"), F.col("amount_paid").alias("register_paid"),
    ).where(F.col("_member").isNotNull())
    both = reported.join(held, (F.col("member_number") == F.col("_member")) & (F.col("claim_type") == F.col("_type")), "left")
    differs = F.lit(False)
    for value in ("outcome", "event_date", "paid"):
        said = F.col(f"reported_{value}")
        differs = differs | (said.isNotNull() & ~said.eqNullSafe(F.col(f"register_{value}")))
    finding = F.when(F.col("_member").isNull(), "Missing").when(differs, "Different").otherwise("Equal")
    return both.select(
        "row_no", "feed", "member_number", "claim_type", "bcid", finding.alias("finding"), "reported_outcome",
        "register_outcome", "reported_event_date", "register_event_date", "reported_paid", "register_paid",
    )


# --------------------------------------------------------------------------- reference SQL


def _failure_sql(table: str, column: str) -> str:
    missing = f"({column} IS NULL OR trim({column}) IN ('', 'NA', 'N/A'))"
    parsed = sql_parse_date(column)
    if table == "payment_extracts" and column in ('start', '"end"'):
        parsed = (f"(CASE WHEN source IN {MANUAL_SHEETS!r} THEN {sql_parse_serial_date(column)} "
                  f"ELSE {sql_parse_date(column)} END)")
    name = column.strip('"')
    return (f"SELECT '{table}' AS table_name, '{name}' AS column_name, row_no, {column} AS value "
            f"FROM (SELECT DISTINCT ON (row_no) * FROM {table}) WHERE NOT {missing} AND {parsed} IS NULL")


DATE_PARSE_FAILURES_SQL = "\nUNION ALL\n".join(
    _failure_sql(t, f'"{c}"' if c == "end" else c) for t, cols in DATE_TEXT_COLUMNS.items() for c in cols
)


def _on_register(select: str) -> str:
    from claimrecon.plans.bind import _register_sql

    return _register_sql() + "\n" + select + "\n"


SCHEME_SCOPED_REGISTER_SQL = _on_register(
    "SELECT scheme_number, bcid, member_number, claim_type, outcome FROM reg "
    "WHERE scheme_number IN ('S-10000', 'S-10001')"
)

RECENT_OR_UNDECIDED_CLAIMS_SQL = _on_register(
    "SELECT bcid, member_number, decision_date, outcome FROM reg "
    "WHERE decision_date >= DATE '2014-11-13' OR outcome IN ('Under Assessment', 'Needs Investigation')"
)

SCHEME_CLAIM_SUMMARY_SQL = _on_register(
    "SELECT scheme_number, outcome, count(*) AS claims, "
    "coalesce(sum(benefit_amount), 0)::DECIMAL(38,6) AS benefit_total, "
    "coalesce(sum(amount_paid), 0)::DECIMAL(38,2) AS paid_total FROM reg GROUP BY scheme_number, outcome"
)
