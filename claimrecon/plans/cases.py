"""Case-system job: from the benefit extract and its side tables to scoped, rolled-up benefits.

Order of the job (each step is a public function so it can be run and tested
on its own):

1. ``benefit_trailer_strip``  - drop the report's trailer records and re-deliveries.
2. ``group_benefits``         - Group business only, one row per benefit id.
3. ``case_payment_totals``    - case-system payment contributions per benefit.
4. ``manual_sheets_conform``  - the four manual payment sheets as one typed table.
5. ``attach_payments``        - case and manual payments on each benefit.
6. ``benefit_classify`` / ``benefit_rollback_as_of`` / ``benefit_outcome``.
7. ``possible_duplicate_claims`` and ``benefit_enrich``.
8. ``benefit_rollup_prechecks``, ``super_contribution_rollup``, ``additional_benefit_rollup``.
9. ``benefit_scope``.

``orphan_side_payments`` and ``descoped_paid_benefits`` are the job's exception
sets; ``additional_rollup_audit`` lists roll-ups for review.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrecon.functions.dates import (
    iso_or_na,
    parse_date,
    parse_serial_date,
    run_date_in_text,
    sql_parse_date,
    sql_parse_serial_date,
)
from claimrecon.functions.text import claim_type_from_name, na_text, never_null
from claimrecon.operators.relational import (
    key_stats,
    join_key_stats,
    once_per_row,
    one_row_constant,
    pick_per_key,
    strict_sum,
    with_lookup_stats,
    zero_if_null,
)
from claimrecon.params import (
    EXCLUDED_BENEFIT_STATUSES,
    EXCLUDED_CLOSED_REASONS,
    MANUAL_SHEETS,
    PAID_HEADER_STATUSES,
    PENDING_STATUSES,
    RunParams,
)
from claimrecon.session import stage_table
from claimrecon.sources.tables import Extracts

MONEY = "decimal(18,2)"
SC_NAME = "Super Contribution"

# Labels of the roll-up pre-checks, in the order they are appended.
LABEL_SC_MISALIGNED = "SC DoE misaligned with Core/Additional Benefit"
LABEL_SAME_AMOUNT = "Multiple BCs with the same Benefit Amount in the same Case"
LABEL_ONE_DOLLAR_PAIR = "<Additional Benefit, Core Benefit> pair with $1 Sum Insured"

# Benefit date columns that arrive as text.
BENEFIT_DATE_COLUMNS = (
    "created_date",
    "date_of_event",
    "date_of_notification",
    "initial_decision",
    "end_of_benefit_period",
    "effective_date_of_claim_closure",
)


# --------------------------------------------------------------------------- extract


def benefit_trailer_strip(benefits: DataFrame) -> DataFrame:
    """The benefit extract without trailer records (no case number) and re-delivered rows."""
    return once_per_row(benefits.where(F.col("case_number").isNotNull()))


def report_run_date(benefits: DataFrame) -> DataFrame:
    """One row, ``run_date``: the extract's run date printed in its trailer records.

    A trailer text carries the date as `` d/m/yyyy``; the last such date in a
    text is taken, and the latest over all trailer records wins.
    """
    trailer = benefits.where(F.col("case_number").isNull())
    return trailer.agg(F.max(run_date_in_text("benefit_claimed_id")).alias("run_date"))


def group_benefits(benefits: DataFrame) -> DataFrame:
    """Group-business benefits, one per benefit id (the first delivered).

    Takes the raw extract or its stripped form: picking the smallest row_no
    per id also drops re-delivered rows, so one aggregate does both.
    """
    group = benefits.where(F.col("case_number").isNotNull() & (F.col("business_type") == "Group"))
    return pick_per_key(group, ["benefit_claimed_id"], few_repeat=True)


# --------------------------------------------------------------------------- payments


def paid_lines(
    payment_lines: DataFrame,
    payments: DataFrame,
    benefits: DataFrame,
    cutover: dt.date,
    end: dt.date,
) -> DataFrame:
    """Contribution lines that were paid within ``[cutover, end]``, with their dates.

    Each contribution line takes missing dates from its payment header, and a
    missing processed date from the header, then the benefit's decision and
    notification dates (first non-null text, then parsed).  Only lines of
    Processed, Approved or Released payments count.
    """

    def in_window(*texts: str) -> F.Column:
        """Whether the first given date is in the window, or none is given yet."""
        text = F.coalesce(*texts)
        return text.isNull() | parse_date(text).between(F.lit(cutover), F.lit(end))

    # Most lines are out of the window by their own date or the header's: they leave before the next join.
    lines = once_per_row(payment_lines).where(in_window("processed_date"))
    header = payments.where(F.col("status").isin(*PAID_HEADER_STATUSES)).select(
        F.col("payment_name").alias("_h_name"),
        F.col("processed_date").alias("_h_processed"),
        F.col("date_from").alias("_h_from"),
        F.col("date_to").alias("_h_to"),
    )
    # Only the three columns the fallback needs are deduplicated (first row per id).
    benefit = pick_per_key(
        benefits.where(F.col("case_number").isNotNull()).select(
            "benefit_claimed_id", "initial_decision", "date_of_notification", "row_no"
        ),
        ["benefit_claimed_id"],
        few_repeat=True,
    ).select(
        F.col("benefit_claimed_id").alias("_b_id"),
        F.col("initial_decision").alias("_b_decision"),
        F.col("date_of_notification").alias("_b_notified"),
    )
    # One bulk payment run can carry a large share of all lines; adaptive execution splits its partition.
    with_header = lines.join(header, lines["payment_name"] == header["_h_name"]).where(
        in_window("processed_date", "_h_processed")
    )
    joined = with_header.join(benefit, with_header["benefit_claimed_id"] == benefit["_b_id"], "left")
    dated = joined.select(
        "benefit_claimed_id",
        "payment_name",
        "amount",
        parse_date(F.coalesce("start", "_h_from")).alias("start_date"),
        parse_date(F.coalesce("through", "_h_to")).alias("through_date"),
        parse_date(F.coalesce("processed_date", "_h_processed", "_b_decision", "_b_notified")).alias("processed"),
    )
    return dated.where(F.col("processed").between(F.lit(cutover), F.lit(end)))


def case_payment_totals(
    payment_lines: DataFrame, payments: DataFrame, benefits: DataFrame, cutover: dt.date, end: dt.date
) -> DataFrame:
    """Amount and period of the :func:`paid_lines` of each benefit id."""
    return line_totals(paid_lines(payment_lines, payments, benefits, cutover, end))


def line_totals(lines: DataFrame) -> DataFrame:
    """Amount and period of the given :func:`paid_lines`, per benefit id."""
    return lines.groupBy("benefit_claimed_id").agg(
        strict_sum("amount").cast(MONEY).alias("amount_paid"),
        F.min("start_date").alias("first_payment_date"),
        F.max("through_date").alias("last_payment_date"),
        F.max("processed").alias("last_processed_date"),
    )


def manual_sheets_conform(payment_extracts: DataFrame) -> DataFrame:
    """The four manual payment sheets as one table: row_no, sheet, id, gross, period."""
    sheets = payment_extracts.where(F.col("source").isin(*MANUAL_SHEETS))
    rows = once_per_row(sheets.select("row_no", "source", "reference", "gross_amount", "start", "end"))
    return rows.select(
        "row_no",
        F.col("source").alias("sheet"),
        F.col("reference").alias("benefit_claimed_id"),
        F.col("gross_amount").alias("gross"),
        parse_serial_date("start").alias("start_date"),
        parse_serial_date("end").alias("end_date"),
    )


def orphan_side_payments(manual: DataFrame, benefits: DataFrame) -> DataFrame:
    """Manual payments whose id (white space removed) is real but names no Group benefit.

    ``benefits`` is the raw or stripped extract; only its ids are read.
    """
    clean_id = F.regexp_replace(F.col("benefit_claimed_id"), r"(?U)\s", "")
    candidates = manual.withColumn("_id", clean_id).where(
        F.col("_id").isNotNull() & ~F.col("_id").isin("N/A", "NA")
    )
    group_ids = benefits.where(F.col("case_number").isNotNull() & (F.col("business_type") == "Group")).select(
        F.col("benefit_claimed_id").alias("_gid")
    )
    orphans = candidates.join(group_ids, candidates["_id"] == group_ids["_gid"], "left_anti")
    return orphans.select("row_no", "sheet", "benefit_claimed_id", "gross")


def unlinked_payment_lines(payment_lines: DataFrame, benefits: DataFrame) -> DataFrame:
    """Case-system payment lines that name no benefit, or a benefit outside Group business.

    Such lines never reach a benefit's paid total; ``reason`` says which case applies.
    """
    lines = once_per_row(payment_lines.select("row_no", "payment_name", "benefit_claimed_id", "amount"))
    kinds = (
        benefits.where(F.col("case_number").isNotNull())
        .groupBy(F.col("benefit_claimed_id").alias("_b_id"))
        .agg(F.max(F.col("business_type") == "Group").alias("_group"))
    )
    out = lines.join(kinds, lines["benefit_claimed_id"] == kinds["_b_id"], "left")
    reason = F.when(F.col("_b_id").isNull(), F.lit("no such benefit")).when(
        ~F.coalesce(F.col("_group"), F.lit(False)), F.lit("not group business")
    )
    return out.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "row_no", "payment_name", "benefit_claimed_id", "amount", "reason"
    )


def manual_payment_totals(manual: DataFrame, strip_ids: bool = False) -> DataFrame:
    """Manual payments per benefit id: gross (nulls as 0) and the paid period.

    Ids match exactly unless ``strip_ids``, which removes white space first.
    """
    if strip_ids:
        manual = manual.withColumn("benefit_claimed_id", F.regexp_replace("benefit_claimed_id", r"(?U)\s", ""))
    return manual.groupBy("benefit_claimed_id").agg(
        F.sum(zero_if_null("gross")).cast(MONEY).alias("manual_paid"),
        F.min("start_date").alias("_m_start"),
        F.max("end_date").alias("_m_end"),
    )


# What attach_payments adds to a benefit.
PAYMENT_COLUMNS = ("manual_paid", "amount_paid", "first_payment_date", "last_payment_date", "last_processed_date")


def attach_payments(benefits: DataFrame, case_totals: DataFrame, manual_totals: DataFrame) -> DataFrame:
    """Add case and manual payments to each benefit and widen its paid period.

    Adds ``manual_paid``, ``amount_paid`` (case + manual, nulls as 0),
    ``first_payment_date``, ``last_payment_date`` and ``last_processed_date``.
    Sheets match on the exact id, so an id typed with spaces matches nothing.
    """
    case = case_totals.select(
        F.col("benefit_claimed_id").alias("_c_id"),
        F.col("amount_paid").alias("_c_paid"),
        F.col("first_payment_date").alias("_c_first"),
        F.col("last_payment_date").alias("_c_last"),
        F.col("last_processed_date").alias("last_processed_date"),
    )
    manual = manual_totals.withColumnRenamed("benefit_claimed_id", "_m_id")
    out = benefits.join(case, benefits["benefit_claimed_id"] == case["_c_id"], "left").join(
        manual, benefits["benefit_claimed_id"] == manual["_m_id"], "left"
    )
    return out.withColumns(
        {
            "manual_paid": zero_if_null("manual_paid").cast(MONEY),
            "amount_paid": (zero_if_null("_c_paid") + zero_if_null("manual_paid")).cast(MONEY),
            "first_payment_date": F.least("_c_first", "_m_start"),
            "last_payment_date": F.greatest("_c_last", "_m_end"),
        }
    ).drop("_c_id", "_c_paid", "_c_first", "_c_last", "_m_id", "_m_start", "_m_end")


def descoped_paid_benefits(paid_benefits: DataFrame) -> DataFrame:
    """Benefits with payments whose closed reason (or status) marks them for exclusion.

    They are reported for re-linking of their payments, not removed.
    """
    excluded = never_null(F.col("closed_reason").isin(*EXCLUDED_CLOSED_REASONS))
    if EXCLUDED_BENEFIT_STATUSES:
        excluded = excluded | never_null(F.col("benefit_claimed_status").isin(*EXCLUDED_BENEFIT_STATUSES))
    return paid_benefits.where(excluded & (F.col("amount_paid") > 0)).select(
        "case_number",
        "benefit_claimed_id",
        "benefit_name",
        "amount_paid",
        "benefit_claimed_status",
        "closed_reason",
        "row_no",
    )


# --------------------------------------------------------------------------- classification


def benefit_classify(benefits: DataFrame) -> DataFrame:
    """Parse benefit dates and derive claim type, tier, open flag, reported date and roll-up keys."""
    parsed = benefits.withColumns({c: parse_date(c) for c in BENEFIT_DATE_COLUMNS})
    name = F.col("benefit_name")
    status = F.col("benefit_claimed_status")
    tier = F.when(never_null(name.contains("Additional")), F.lit("Additional")).otherwise(F.lit("Core"))
    add_key = F.concat_ws("-", na_text("case_number"), na_text("benefit_category"), iso_or_na(F.col("date_of_event")))
    return parsed.withColumns(
        {
            "claim_type": claim_type_from_name(name),
            "benefit_amount": zero_if_null("benefit_amount").cast(MONEY),
            "open_status": F.when(status == "Closed", status).when(status.isNotNull(), F.lit("Open")),
            "date_reported": F.col("date_of_notification"),
            "benefit_closure_date": F.col("effective_date_of_claim_closure"),
            "tier": tier,
            "add_key": add_key,
        }
    ).withColumn("sc_key", F.concat(F.col("add_key"), F.lit("-"), F.col("tier")))


def benefit_rollback_as_of(classified: DataFrame, end: dt.date) -> DataFrame:
    """Undo decisions taken after ``end``: such benefits become Pending with no decision data."""
    late = never_null(F.col("initial_decision") > F.lit(end))
    return classified.withColumns(
        {
            "benefit_claimed_status": F.when(late, F.lit("Pending")).otherwise(F.col("benefit_claimed_status")),
            "closed_reason": F.when(~late, F.col("closed_reason")),
            "closed_reason_category": F.when(~late, F.col("closed_reason_category")),
            "initial_decision": F.when(~late, F.col("initial_decision")),
        }
    )


def benefit_outcome(rolled_back: DataFrame) -> DataFrame:
    """Outcome from the (rolled-back) status and, for closed benefits, the reason category."""
    status = F.col("benefit_claimed_status")
    category = F.col("closed_reason_category")
    closed = (
        F.when(category == "None", F.lit("Withdraw"))
        .when(category == "Approved", F.lit("Admit"))
        .when(category == "Denied", F.lit("Decline"))
        .otherwise(category)
    )
    outcome = (
        F.when(status == "Approved", F.lit("Admit"))
        .when(status == "Denied", F.lit("Decline"))
        .when(status.isin(*PENDING_STATUSES), F.lit("Under Assessment"))
        .when(status == "Closed", closed)
        .otherwise(F.lit("Needs Investigation"))
    )
    return rolled_back.withColumn("outcome", outcome)


def _join_case(benefits: DataFrame, facts: DataFrame) -> DataFrame:
    """Left join of ``facts``, one row per ``_case``.

    All facts about a benefit's groups are brought together by case first, so the wide
    benefit rows are shuffled once, by case number, for all of them.
    """
    return benefits.join(facts, benefits["case_number"] == facts["_case"], "left").drop("_case")


def possible_duplicate_claims(benefits: DataFrame) -> DataFrame:
    """Flag benefits sharing (policy, claim type); null policies form one group per claim type."""
    keys = ["policy", "claim_type"]
    shared = key_stats(benefits, keys, F.count(F.lit(1)).alias("_n")).where("_n > 1")
    members = join_key_stats(benefits.select("case_number", *keys), shared, keys, "left_semi")
    by_case = members.groupBy(F.col("case_number").alias("_case")).agg(F.collect_set(F.struct(*keys)).alias("_shared"))
    out = _join_case(benefits, by_case)
    return out.withColumn("possible_duplicate", never_null(F.array_contains("_shared", F.struct(*keys)))).drop("_shared")


def with_duplicate_cases(rows: DataFrame, benefits: DataFrame) -> DataFrame:
    """Add ``dup_cases`` to ``rows``: the case numbers of all ``benefits`` of its (policy, claim type).

    They are joined with ',' in ``row_no`` order.  The text grows with its
    group, so only tables that publish the list call this.
    """
    ordered = F.array_sort(F.collect_list(F.struct("row_no", "case_number")))
    cases = F.array_join(F.transform(ordered, lambda x: x["case_number"]), ",").alias("dup_cases")
    return with_lookup_stats(rows, benefits, ["policy", "claim_type"], cases)


def scheme_name_lookup(code_maps: DataFrame) -> DataFrame:
    """Scheme number to name, keeping the first listed name of each scheme."""
    schemes = code_maps.where(F.col("map") == "scheme").select("code", "value", "row_no")
    first = pick_per_key(schemes, ["code"])
    return first.select(F.col("code").alias("scheme_number"), F.col("value").alias("scheme_name"))


def latest_case_diagnosis(diagnoses: DataFrame) -> DataFrame:
    """Cause of claim per case from its latest primary or cause-of-death diagnosis."""
    dated = diagnoses.where(F.col("type").isin("Primary", "Cause of Death")).select(
        "case_number",
        "row_no",
        F.coalesce(parse_date("start_date"), parse_date("created_date")).alias("_d"),
        F.coalesce("medical_code", "medical_code_description").alias("cause"),
    ).where(F.col("_d").isNotNull())
    # Latest date first; among equal dates the smallest row_no.
    best = F.max(F.struct(F.col("_d"), (-F.col("row_no")).alias("_r"), F.col("cause")))
    return dated.groupBy("case_number").agg(best.alias("_b")).select("case_number", F.col("_b.cause").alias("cause"))


def benefit_enrich(
    benefits: DataFrame, case_parties: DataFrame, schemes: DataFrame, causes: DataFrame
) -> DataFrame:
    """Attach claimant and policy data, scheme name and cause of claim.

    Every case_parties record of a case gives a row, so a case with two
    records doubles its benefits.
    """
    parties = case_parties.select(
        F.col("case_number").alias("_p_case"),
        F.lower("first_name").alias("first_name"),
        "middle_name",
        F.lower("last_name").alias("last_name"),
        parse_date("birth_date").alias("birth_date"),
        "gender",
        "scheme",
        parse_date("date_joined_fund").alias("date_joined_fund"),
        F.col("legacy_member").alias("legacy_claim_number"),
    )
    scheme_names = schemes.withColumnRenamed("scheme_number", "_s_number")
    cause = causes.withColumnRenamed("case_number", "_d_case")
    parties = parties.join(scheme_names, parties["scheme"] == scheme_names["_s_number"], "left")
    out = benefits.join(parties, benefits["case_number"] == parties["_p_case"], "left")
    out = out.join(cause, out["case_number"] == cause["_d_case"], "left")
    return out.drop("_p_case", "_s_number", "_d_case")


# --------------------------------------------------------------------------- roll-ups


def _text_key(column: str) -> F.Column:
    """A date or amount as text, with null as a value of its own."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def benefit_rollup_prechecks(benefits: DataFrame) -> DataFrame:
    """Label rider structures that make the roll-ups doubtful (``sc_additional_exceptions``).

    1. a Group GSC super-contribution row alone in its ``sc_key``;
    2. another benefit of the case with the same benefit amount;
    3. in one (case, event date), a non-rider benefit with amount 1 next to one
       with another amount.
    """
    name = F.col("benefit_name")
    is_sc = never_null(name.contains(SC_NAME))
    amount = F.col("benefit_amount")
    amount_text, event_text = _text_key("benefit_amount"), _text_key("date_of_event")
    lone_rider = (F.count(F.lit(1)) == 1) & F.max(is_sc & never_null(F.col("benefit_category") == "Group GSC"))
    lone = benefits.groupBy("sc_key").agg(F.min("case_number").alias("_case"), lone_rider.alias("_found"))
    same = benefits.groupBy("case_number", amount_text.alias("_key")).agg((F.count(F.lit(1)) > 1).alias("_found"))
    pairs = benefits.where(~is_sc).groupBy("case_number", event_text.alias("_key")).agg(
        (F.max(amount == 1) & F.max(amount != 1)).alias("_found")
    )
    found = None
    for kind, groups in (("_lone", lone.select("_case", F.col("sc_key").alias("_key"), "_found")), ("_same", same), ("_pairs", pairs)):
        part = groups.where("_found").toDF("_case", "_key", "_found").select("_case", "_key", F.lit(kind).alias("_kind"))
        found = part if found is None else found.unionByName(part)
    by_case = found.groupBy("_case").agg(
        *[F.collect_set(F.when(F.col("_kind") == kind, F.col("_key"))).alias(kind) for kind in ("_lone", "_same", "_pairs")]
    )
    out = _join_case(benefits, by_case)
    labels = [
        (F.array_contains("_lone", F.col("sc_key")), LABEL_SC_MISALIGNED),
        (F.array_contains("_same", amount_text), LABEL_SAME_AMOUNT),
        (F.array_contains("_pairs", event_text), LABEL_ONE_DOLLAR_PAIR),
    ]
    text = F.concat_ws("", *[F.when(never_null(cond), F.lit(label + " - ")) for cond, label in labels])
    return out.withColumn("sc_additional_exceptions", text).drop("_lone", "_same", "_pairs")


def _first_rider(benefits: DataFrame, prefix: str, tag: str) -> DataFrame:
    """The first row (smallest row_no) per case whose name starts with ``prefix``."""
    riders = benefits.where(never_null(F.col("benefit_name").startswith(prefix))).select(
        "case_number", "row_no", "sc_key", "benefit_amount", "sum_insured", "amount_paid"
    )
    first = pick_per_key(riders, ["case_number"])
    return first.select(
        F.col("case_number").alias("_case"),
        F.col("sc_key").alias(f"_{tag}_key"),
        F.col("benefit_amount").alias(f"_{tag}_ba"),
        F.col("sum_insured").alias(f"_{tag}_si"),
        F.col("amount_paid").alias(f"_{tag}_ap"),
    )


def super_contribution_rollup(benefits: DataFrame, riders: DataFrame | None = None) -> DataFrame:
    """Remove super-contribution riders and add each case's first rider to its parent key.

    Adds ``benefit_amount_core_sc``, ``sum_insured_core_sc`` and
    ``amount_paid_core_sc``; the original amounts are kept.  Rows sharing an
    ``sc_key`` each receive the full rider amounts, and later riders of a
    case are not added.  An ``sc_key`` starts with its case number, so riders are
    joined by case.  They come from ``riders`` if given: the same benefits before
    claimant records double them.
    """
    source = benefits if riders is None else riders
    core = benefits.where(~never_null(F.col("benefit_name").contains(SC_NAME)))
    out = _join_case(core, _first_rider(source, SC_NAME, "s"))
    out = _join_case(out, _first_rider(source, "Additional " + SC_NAME, "a"))

    def rider(tag: str, amount: str) -> F.Column:
        return F.when(F.col("sc_key") == F.col(f"_{tag}_key"), zero_if_null(f"_{tag}_{amount}")).otherwise(F.lit(0))

    def total(own: str, amount: str) -> F.Column:
        return (zero_if_null(own) + rider("s", amount) + rider("a", amount)).cast(MONEY)

    return out.withColumns(
        {
            "benefit_amount_core_sc": total("benefit_amount", "ba"),
            "sum_insured_core_sc": total("sum_insured", "si"),
            "amount_paid_core_sc": total("amount_paid", "ap"),
        }
    ).drop(*[f"_{t}_{k}" for t in ("s", "a") for k in ("key", "ba", "si", "ap")])


def additional_benefit_rollup(benefits: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Fold Additional-tier benefits into the core benefit with the same key and outcome.

    An Additional row is removed when its (case, add_key, outcome, decision
    date) group holds both tiers and its outcome is Admit, Decline or
    Withdraw.  Each remaining row is joined to the removed rows with the same
    ``add_key`` and outcome and the other tier, giving ``*_total`` amounts,
    ``benefit_amount_add`` and ``outcome_add``.  An ``add_key`` starts with its case
    number, so removed rows are joined by case.  They are found in ``source`` if
    given: the same rows with no more than the columns used here.
    """
    group = ["add_key", "outcome", "initial_decision"]
    rows = (benefits if source is None else source).where(F.col("outcome").isin("Admit", "Decline", "Withdraw"))
    removed = F.struct(
        F.col("outcome").alias("_m_outcome"), F.col("benefit_amount").alias("_m_ba"), F.col("sum_insured").alias("_m_si"),
        F.col("amount_paid").alias("_m_ap"), F.col("add_key").alias("_m_key"),
    )
    groups = rows.groupBy("case_number", *group).agg(
        F.collect_list(F.when(F.col("tier") == "Additional", removed)).alias("_rows"), F.min("tier").alias("_a"), F.max("tier").alias("_b")
    ).where("_a <> _b")
    by_case = groups.groupBy(F.col("case_number").alias("_case")).agg(
        F.collect_list(F.struct(*group)).alias("_both"), F.flatten(F.collect_list("_rows")).alias("_rows")
    )
    out = _join_case(benefits, by_case)
    gone = (F.col("tier") == "Additional") & F.array_contains("_both", F.struct(*group))
    matching = F.filter("_rows", lambda r: (r["_m_key"] == F.col("add_key")) & (r["_m_outcome"] == F.col("outcome")))
    out = out.where(~never_null(gone)).withColumn("_rows", F.when(F.col("tier") != "Additional", matching)).drop("_both")
    out = out.select(*benefits.columns, F.explode_outer("_rows").alias("_m")).select(*benefits.columns, "_m.*")
    return out.withColumns(
        {
            "benefit_amount_add": F.col("_m_ba"),
            "outcome_add": F.col("_m_outcome"),
            "benefit_amount_total": (zero_if_null("benefit_amount_core_sc") + zero_if_null("_m_ba")).cast(MONEY),
            "sum_insured_total": (zero_if_null("sum_insured_core_sc") + zero_if_null("_m_si")).cast(MONEY),
            "amount_paid_total": (zero_if_null("amount_paid_core_sc") + zero_if_null("_m_ap")).cast(MONEY),
        }
    ).drop("_m_key", "_m_outcome", "_m_ba", "_m_si", "_m_ap")


def _credit_first(rows: DataFrame, keys: list[str], totals: DataFrame, amounts: dict[str, str]) -> DataFrame:
    """Join per-key ``totals`` and add them only to the first row (smallest row_no) of each key."""
    first = key_stats(rows, keys, F.min("row_no").alias("_first"))
    out = join_key_stats(rows, first, keys)
    out = join_key_stats(out, totals, keys)
    parent = F.col("row_no") == F.col("_first")
    return out.withColumns(
        {target: (zero_if_null(own) + F.when(parent, zero_if_null(f"_t_{own}")).otherwise(F.lit(0))).cast(MONEY)
         for own, target in amounts.items()}
    ).drop("_first", *[f"_t_{own}" for own in amounts])


def super_contribution_rollup_corrected(benefits: DataFrame) -> DataFrame:
    """Corrected rider roll-up: every rider of an ``sc_key`` is summed and credited to one parent.

    Unlike :func:`super_contribution_rollup`, later riders of a case are not
    lost and parents sharing a key are not each credited in full; the first
    parent (smallest row_no) receives the key's total.  Riders whose key has
    no parent are listed by :func:`unmatched_super_contributions`.
    """
    name = F.col("benefit_name")
    core = benefits.where(~never_null(name.contains(SC_NAME)))
    riders = benefits.where(never_null(name.startswith(SC_NAME) | name.startswith("Additional " + SC_NAME)))
    totals = key_stats(
        riders, ["sc_key"], *[F.sum(zero_if_null(c)).alias(f"_t_{c}") for c in ("benefit_amount", "sum_insured", "amount_paid")]
    )
    return _credit_first(core, ["sc_key"], totals, {
        "benefit_amount": "benefit_amount_core_sc",
        "sum_insured": "sum_insured_core_sc",
        "amount_paid": "amount_paid_core_sc",
    })


def unmatched_super_contributions(benefits: DataFrame) -> DataFrame:
    """Super-contribution riders whose ``sc_key`` has no parent benefit to roll into."""
    name = F.col("benefit_name")
    core_keys = benefits.where(~never_null(name.contains(SC_NAME))).select(F.col("sc_key").alias("_k"))
    riders = benefits.where(never_null(name.startswith(SC_NAME) | name.startswith("Additional " + SC_NAME)))
    return riders.join(core_keys, riders["sc_key"] == core_keys["_k"], "left_anti")


def additional_benefit_rollup_corrected(benefits: DataFrame) -> DataFrame:
    """Corrected Additional roll-up on the full (case, add_key, outcome, decision date) key.

    The removed Additional rows of a group are summed, including their own
    rolled-in riders, and credited once, to the group's first Core row, so
    two Additional rows no longer duplicate their core row.
    """
    keys = ["case_number", "add_key", "outcome", "initial_decision"]
    tiers = key_stats(benefits, keys, (F.max("tier") != F.min("tier")).alias("_both"))
    flagged = join_key_stats(benefits, tiers, keys)
    removed_flag = never_null(
        (F.col("tier") == "Additional") & F.col("_both") & F.col("outcome").isin("Admit", "Decline", "Withdraw")
    )
    flagged = flagged.withColumn("_removed", removed_flag).drop("_both")
    remaining = flagged.where(~F.col("_removed")).drop("_removed")
    removed = flagged.where(F.col("_removed"))
    totals = key_stats(removed, keys, F.sum(zero_if_null("benefit_amount_core_sc")).alias("_add_ba"),
                       F.sum(zero_if_null("sum_insured_core_sc")).alias("_add_si"),
                       F.sum(zero_if_null("amount_paid_core_sc")).alias("_add_ap"),
                       F.first("outcome").alias("_add_outcome"))
    core_rows = remaining.where(F.col("tier") == "Core")
    first = key_stats(core_rows, keys, F.min("row_no").alias("_first"))
    out = join_key_stats(join_key_stats(remaining, first, keys), totals, keys)
    credited = (F.col("tier") == "Core") & (F.col("row_no") == F.col("_first"))

    def add(c: str) -> F.Column:
        return F.when(credited, F.col(c))

    return out.withColumns(
        {
            "benefit_amount_add": add("_add_ba").cast(MONEY),
            "outcome_add": add("_add_outcome"),
            "benefit_amount_total": (zero_if_null("benefit_amount_core_sc") + zero_if_null(add("_add_ba"))).cast(MONEY),
            "sum_insured_total": (zero_if_null("sum_insured_core_sc") + zero_if_null(add("_add_si"))).cast(MONEY),
            "amount_paid_total": (zero_if_null("amount_paid_core_sc") + zero_if_null(add("_add_ap"))).cast(MONEY),
        }
    ).drop("_first", "_add_ba", "_add_si", "_add_ap", "_add_outcome")


AUDIT_COLUMNS = (
    "add_key",
    "benefit_claimed_id",
    "benefit_name",
    "benefit_amount",
    "benefit_amount_add",
    "benefit_amount_total",
    "benefit_claimed_status",
    "closed_reason",
    "outcome",
    "outcome_add",
    "sc_additional_exceptions",
)


def additional_rollup_audit(rolled_up: DataFrame) -> DataFrame:
    """Benefits that absorbed an Additional benefit, audit columns first, sorted by ``add_key``."""
    rest = [c for c in rolled_up.columns if c not in AUDIT_COLUMNS]
    return rolled_up.where(F.col("benefit_amount_add") > 0).select(*AUDIT_COLUMNS, *rest).orderBy("add_key")


def benefit_scope(rolled_up: DataFrame, end: dt.date) -> DataFrame:
    """Claims (not enquiries or complaints) that are not incomplete and were notified by ``end``."""
    return rolled_up.where(
        (F.col("case_type") == "Claim")
        & (F.col("case_status") != "Incomplete")
        & (F.col("date_of_notification") <= F.lit(end))
    )


# --------------------------------------------------------------------------- whole job


CASE_BENEFIT_COLUMNS = (
    "benefit_claimed_id", "case_number", "scheme", "scheme_name", "first_name", "middle_name",
    "last_name", "birth_date", "gender", "claim_type", "date_of_event", "date_of_notification",
    "date_reported", "initial_decision", "waiting_period", "waiting_units", "benefit_claimed_status",
    "closed_reason", "closed_reason_category", "open_status", "outcome", "benefit_amount_total",
    "sum_insured_total", "amount_paid_total", "first_payment_date", "last_payment_date",
    "last_processed_date", "benefit_period", "end_of_benefit_period", "benefit_closure_date",
    "date_joined_fund", "cause", "legacy_claim_number", "possible_duplicate", "dup_cases",
    "sc_additional_exceptions", "report_run_date",
)


class CaseJob:
    """The case job's intermediate tables for one set of extracts and parameters.

    Steps are built on first use.  The benefits with their payments, rolled up and
    scoped are saved because several later steps read each of them.
    """

    def __init__(self, ext: Extracts, params: RunParams):
        self.ext = ext
        self.params = params

    @cached_property
    def stripped(self) -> DataFrame:
        return benefit_trailer_strip(self.ext["benefits"])

    @cached_property
    def run_date(self) -> DataFrame:
        return report_run_date(self.ext["benefits"])

    @cached_property
    def group(self) -> DataFrame:
        return group_benefits(self.ext["benefits"])

    def _payment_inputs(self) -> tuple:
        p = self.params
        return self.ext["payment_lines"], self.ext["payments"], self.ext["benefits"], p.cutover, p.case_end

    @cached_property
    def paid_lines(self) -> DataFrame:
        return paid_lines(*self._payment_inputs())

    @cached_property
    def case_totals(self) -> DataFrame:
        return case_payment_totals(*self._payment_inputs())

    @cached_property
    def manual(self) -> DataFrame:
        return manual_sheets_conform(self.ext["payment_extracts"])

    @cached_property
    def manual_totals(self) -> DataFrame:
        return manual_payment_totals(self.manual, self.params.strip_manual_ids)

    @cached_property
    def paid(self) -> DataFrame:
        """The benefits with their payments, saved: exception sets and every fact about groups come from this table."""
        return stage_table(attach_payments(self.group, self.case_totals, self.manual_totals))

    def with_earlier_end(self, end: dt.date) -> CaseJob:
        """The same job as of ``end``, a date before this job's own.

        Lines paid by then are among this job's lines, so the extracts are read and
        shuffled once for both jobs, and one saved table holds the payments of both.
        """
        earlier = CaseJob(self.ext, replace(self.params, case_end=end))
        lines = stage_table(self.paid_lines)
        later = {c: f"_later_{c}" for c in PAYMENT_COLUMNS}
        paid = attach_payments(self.group, line_totals(lines), self.manual_totals).withColumnsRenamed(later)
        until_end = line_totals(lines.where(F.col("processed") <= F.lit(end)))
        both = stage_table(attach_payments(paid, until_end, self.manual_totals))
        earlier.paid = both.drop(*later.values())
        self.paid = both.drop(*later).withColumnsRenamed({name: c for c, name in later.items()})
        return earlier

    @cached_property
    def orphans(self) -> DataFrame:
        return orphan_side_payments(self.manual, self.ext["benefits"])

    @cached_property
    def descoped(self) -> DataFrame:
        return descoped_paid_benefits(self.paid)

    @cached_property
    def classified(self) -> DataFrame:
        paid = self.paid
        if self.params.remove_descoped:
            paid = paid.where(~never_null(F.col("closed_reason").isin(*EXCLUDED_CLOSED_REASONS)))
        return benefit_classify(paid)

    @cached_property
    def rolled_back(self) -> DataFrame:
        return benefit_rollback_as_of(self.classified, self.params.case_end)

    @cached_property
    def with_outcome(self) -> DataFrame:
        return benefit_outcome(self.rolled_back)

    @cached_property
    def flagged(self) -> DataFrame:
        return possible_duplicate_claims(self.with_outcome)

    @cached_property
    def schemes(self) -> DataFrame:
        return scheme_name_lookup(self.ext["code_maps"])

    @cached_property
    def causes(self) -> DataFrame:
        return latest_case_diagnosis(self.ext["diagnoses"])

    @cached_property
    def enriched(self) -> DataFrame:
        enriched = benefit_enrich(self.prechecked, self.ext["case_parties"], self.schemes, self.causes)
        return stage_table(enriched) if self.params.corrected_rollups else enriched

    @cached_property
    def prechecked(self) -> DataFrame:
        """Labels belong to the benefit, so they come before claimant records double its rows."""
        return benefit_rollup_prechecks(self.flagged)

    @cached_property
    def sc_rolled(self) -> DataFrame:
        if self.params.corrected_rollups:
            return super_contribution_rollup_corrected(self.enriched)
        return super_contribution_rollup(self.enriched, self.with_outcome)

    def _rolled_up(self) -> DataFrame:
        if self.params.corrected_rollups:
            return additional_benefit_rollup_corrected(self.sc_rolled)
        # As in the enriched table, a case's benefits come once per claimant record.
        core = self.with_outcome.where(~never_null(F.col("benefit_name").contains(SC_NAME))).select(
            "case_number", "add_key", "outcome", "initial_decision", "tier", "benefit_amount", "sum_insured", "amount_paid"
        )
        source = core.join(self.ext["case_parties"].select("case_number"), "case_number", "left")
        return additional_benefit_rollup(self.sc_rolled, source)

    @cached_property
    def rolled_up(self) -> DataFrame:
        return stage_table(self._rolled_up())

    @cached_property
    def audit(self) -> DataFrame:
        return additional_rollup_audit(self.rolled_up)

    def _in_scope(self, rolled_up: DataFrame) -> DataFrame:
        run_date = self.run_date.withColumnRenamed("run_date", "report_run_date")
        return one_row_constant(benefit_scope(rolled_up, self.params.case_end), run_date)

    @cached_property
    def scoped(self) -> DataFrame:
        return stage_table(self._in_scope(self.rolled_up))

    def exception_sets(self) -> DataFrame:
        """Orphan manual payments per sheet and descoped paid benefits, tagged by set name."""
        orphans = self.orphans.select(
            F.concat(F.lit("orphan_"), F.col("sheet")).alias("exception"),
            "row_no",
            "benefit_claimed_id",
            F.col("gross").alias("amount"),
        )
        descoped = self.descoped.select(
            F.lit("descoped_with_payment").alias("exception"),
            "row_no",
            "benefit_claimed_id",
            F.col("amount_paid").alias("amount"),
        )
        return orphans.unionByName(descoped)

    def benefits(self) -> DataFrame:
        """The scoped benefit table in its published column order."""
        return with_duplicate_cases(self.scoped, self.with_outcome).select(*CASE_BENEFIT_COLUMNS)

    def register_benefits(self, *more: str) -> DataFrame:
        """The scoped benefit table without the case lists, which the register doesn't use, and with columns ``more``.

        Nothing is saved on the way, so that only columns the caller selects are
        shuffled.  Save the result to read it several times.
        """
        return self._in_scope(self._rolled_up()).select(*[c for c in CASE_BENEFIT_COLUMNS if c != "dup_cases"], *more)


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw extracts (registered as views under their
# names) that state what some steps return; the tests compare the steps with them.

_d = sql_parse_date

BENEFIT_TRAILER_STRIP_SQL = """
SELECT DISTINCT ON (row_no) row_no, benefit_claimed_id, case_number, benefit_name, benefit_amount
FROM benefits WHERE case_number IS NOT NULL
"""

REPORT_RUN_DATE_SQL = f"""
SELECT max({_d("regexp_extract_all(benefit_claimed_id, ' ([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})', 1)[-1]")}) AS run_date
FROM benefits WHERE case_number IS NULL
"""

SCHEME_NAME_LOOKUP_SQL = """
SELECT code AS scheme_number, arg_min(value, row_no) AS scheme_name
FROM code_maps WHERE map = 'scheme' GROUP BY code
"""

LATEST_CASE_DIAGNOSIS_SQL = f"""
WITH d AS (
  SELECT case_number, row_no, coalesce({_d("start_date")}, {_d("created_date")}) AS dt,
         coalesce(medical_code, medical_code_description) AS cause
  FROM diagnoses WHERE type IN ('Primary', 'Cause of Death'))
SELECT case_number, cause FROM d WHERE dt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY case_number ORDER BY dt DESC, row_no) = 1
"""

MANUAL_SHEETS_CONFORM_SQL = f"""
SELECT DISTINCT ON (row_no) row_no, source AS sheet, reference AS benefit_claimed_id, gross_amount AS gross,
       {sql_parse_serial_date("start")} AS start_date, {sql_parse_serial_date('"end"')} AS end_date
FROM payment_extracts WHERE source IN ('adhoc_jul_aug', 'finance_jul_aug', 'adhoc_sep', 'finance_sep')
"""

CASE_PAYMENT_TOTALS_SQL = f"""
WITH l AS (SELECT DISTINCT ON (row_no) * FROM payment_lines),
b AS (SELECT DISTINCT ON (benefit_claimed_id) benefit_claimed_id, initial_decision, date_of_notification
      FROM benefits WHERE case_number IS NOT NULL ORDER BY benefit_claimed_id, row_no),
j AS (
  SELECT l.benefit_claimed_id, l.amount, p.status,
         {_d("coalesce(l.start, p.date_from)")} AS s,
         {_d("coalesce(l.through, p.date_to)")} AS t,
         {_d("coalesce(l.processed_date, p.processed_date, b.initial_decision, b.date_of_notification)")} AS pr
  FROM l LEFT JOIN payments p ON l.payment_name = p.payment_name
         LEFT JOIN b ON l.benefit_claimed_id = b.benefit_claimed_id)
SELECT benefit_claimed_id,
       CASE WHEN count(amount) = count(*) THEN sum(amount) END::DECIMAL(18,2) AS amount_paid,
       min(s) AS first_payment_date, max(t) AS last_payment_date, max(pr) AS last_processed_date
FROM j WHERE status IN ('Processed', 'Approved', 'Released') AND pr BETWEEN DATE '2019-06-08' AND DATE '2019-11-13'
GROUP BY benefit_claimed_id
"""

ORPHAN_SIDE_PAYMENTS_SQL = """
WITH m AS (SELECT DISTINCT ON (row_no) row_no, source AS sheet, reference AS benefit_claimed_id,
                  gross_amount AS gross, regexp_replace(reference, '\\s', '', 'g') AS id
           FROM payment_extracts WHERE source IN ('adhoc_jul_aug', 'finance_jul_aug', 'adhoc_sep', 'finance_sep'))
SELECT row_no, sheet, benefit_claimed_id, gross FROM m
WHERE id IS NOT NULL AND id NOT IN ('N/A', 'NA')
  AND id NOT IN (SELECT benefit_claimed_id FROM benefits
                 WHERE case_number IS NOT NULL AND business_type = 'Group')
"""

UNLINKED_PAYMENT_LINES_SQL = """
WITH l AS (SELECT DISTINCT ON (row_no) row_no, payment_name, benefit_claimed_id, amount FROM payment_lines),
b AS (SELECT benefit_claimed_id, bool_or(coalesce(business_type = 'Group', false)) AS grp
      FROM benefits WHERE case_number IS NOT NULL GROUP BY benefit_claimed_id)
SELECT l.row_no, l.payment_name, l.benefit_claimed_id, l.amount,
       CASE WHEN b.benefit_claimed_id IS NULL THEN 'no such benefit' ELSE 'not group business' END AS reason
FROM l LEFT JOIN b ON l.benefit_claimed_id = b.benefit_claimed_id
WHERE b.benefit_claimed_id IS NULL OR NOT b.grp
"""

# Group benefits, one per id (first delivered), as the steps below start from them.
_GROUP_SQL = """
g AS (SELECT * FROM benefits WHERE case_number IS NOT NULL AND business_type = 'Group'
      QUALIFY row_number() OVER (PARTITION BY benefit_claimed_id ORDER BY row_no) = 1)"""

_CLASSIFY_SQL = f"""
c AS (SELECT *, CASE
    WHEN contains(lower(benefit_name), 'income protection') THEN 'DII'
    WHEN contains(lower(benefit_name), 'business expense') THEN 'Business Expense'
    WHEN contains(lower(benefit_name), 'terminal illness') THEN 'Death'
    WHEN contains(lower(benefit_name), 'critical illness') THEN 'Critical Illness'
    WHEN contains(lower(benefit_name), 'total and permanent disability') THEN 'TPD'
    WHEN contains(lower(benefit_name), 'involuntary unemployment') THEN 'Involuntary Unemployment'
    WHEN contains(lower(benefit_name), 'disablement') THEN 'TPD'
    WHEN contains(lower(benefit_name), 'death benefit') THEN 'Death'
    WHEN contains(lower(benefit_name), 'life cover') THEN 'Death'
    WHEN contains(lower(benefit_name), 'accidental death') THEN 'Accidental Death'
    WHEN contains(lower(benefit_name), 'accidental injury') THEN 'Accidental Injury'
    WHEN contains(lower(benefit_name), 'premium waiver') THEN 'Premium Waiver'
    WHEN contains(lower(benefit_name), 'super contribution') THEN 'Super Contribution'
    WHEN contains(lower(benefit_name), 'hospital') THEN 'Hospital Benefit'
    ELSE benefit_name END AS claim_type,
  coalesce(benefit_amount, 0)::DECIMAL(18,2) AS amount0,
  CASE WHEN benefit_claimed_status = 'Closed' THEN 'Closed'
       WHEN benefit_claimed_status IS NOT NULL THEN 'Open' END AS open_status,
  {sql_parse_date("date_of_notification")} AS date_reported,
  CASE WHEN contains(benefit_name, 'Additional') THEN 'Additional' ELSE 'Core' END AS tier,
  coalesce(case_number, 'NA') || '-' || coalesce(benefit_category, 'NA') || '-' ||
    coalesce(strftime({sql_parse_date("date_of_event")}, '%Y-%m-%d'), 'NA') AS add_key,
  {sql_parse_date("initial_decision")} AS decision
  FROM g)"""

BENEFIT_CLASSIFY_SQL = f"""
WITH {_GROUP_SQL}, {_CLASSIFY_SQL}
SELECT benefit_claimed_id, claim_type, amount0 AS benefit_amount, open_status, date_reported, tier, add_key,
       add_key || '-' || tier AS sc_key
FROM c
"""

_ROLLBACK_SQL = """
r AS (SELECT *, decision > DATE '2019-11-13' AS late FROM c),
rb AS (SELECT benefit_claimed_id, open_status,
       CASE WHEN late THEN 'Pending' ELSE benefit_claimed_status END AS status,
       CASE WHEN late THEN NULL ELSE closed_reason END AS reason,
       CASE WHEN late THEN NULL ELSE closed_reason_category END AS category,
       CASE WHEN late THEN NULL ELSE decision END AS decision
       FROM r)"""

BENEFIT_ROLLBACK_AS_OF_SQL = f"""
WITH {_GROUP_SQL}, {_CLASSIFY_SQL}, {_ROLLBACK_SQL}
SELECT benefit_claimed_id, status AS benefit_claimed_status, reason AS closed_reason,
       category AS closed_reason_category, decision AS initial_decision, open_status
FROM rb
"""

BENEFIT_OUTCOME_SQL = f"""
WITH {_GROUP_SQL}, {_CLASSIFY_SQL}, {_ROLLBACK_SQL}
SELECT benefit_claimed_id, status AS benefit_claimed_status, category AS closed_reason_category,
  CASE WHEN status = 'Approved' THEN 'Admit'
       WHEN status = 'Denied' THEN 'Decline'
       WHEN status IN ('Pending', 'Under Assessment', 'Re-insurer Approval Required', 'Submitted for Approval',
                       'Trustee Referral Required', 'Trustee Referral Completed', 'Approval Rejected')
         THEN 'Under Assessment'
       WHEN status = 'Closed' THEN CASE category WHEN 'None' THEN 'Withdraw' WHEN 'Approved' THEN 'Admit'
                                                 WHEN 'Denied' THEN 'Decline' ELSE category END
       ELSE 'Needs Investigation' END AS outcome
FROM rb
"""

POSSIBLE_DUPLICATE_CLAIMS_SQL = f"""
WITH {_GROUP_SQL}, {_CLASSIFY_SQL}
SELECT benefit_claimed_id, policy, claim_type,
       count(*) OVER (PARTITION BY policy, claim_type) > 1 AS possible_duplicate,
       string_agg(case_number, ',' ORDER BY row_no) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING
                                                          AND UNBOUNDED FOLLOWING) AS dup_cases
FROM c WINDOW w AS (PARTITION BY policy, claim_type ORDER BY row_no)
"""

BENEFIT_MANUAL_PAYMENTS_SQL = f"""
WITH {_GROUP_SQL},
case_paid AS ({CASE_PAYMENT_TOTALS_SQL}),
m AS (SELECT DISTINCT ON (row_no) reference AS id, gross_amount,
             {sql_parse_serial_date("start")} AS s, {sql_parse_serial_date('"end"')} AS e
      FROM payment_extracts WHERE source IN ('adhoc_jul_aug', 'finance_jul_aug', 'adhoc_sep', 'finance_sep')),
mt AS (SELECT id, sum(coalesce(gross_amount, 0)) AS manual_paid, min(s) AS s, max(e) AS e FROM m GROUP BY id)
SELECT g.benefit_claimed_id, coalesce(mt.manual_paid, 0)::DECIMAL(18,2) AS manual_paid,
       (coalesce(cp.amount_paid, 0) + coalesce(mt.manual_paid, 0))::DECIMAL(18,2) AS amount_paid,
       least(cp.first_payment_date, mt.s) AS first_payment_date,
       greatest(cp.last_payment_date, mt.e) AS last_payment_date
FROM g LEFT JOIN case_paid cp ON g.benefit_claimed_id = cp.benefit_claimed_id
       LEFT JOIN mt ON g.benefit_claimed_id = mt.id
"""

DESCOPED_PAID_BENEFITS_SQL = f"""
WITH {_GROUP_SQL}, paid AS ({BENEFIT_MANUAL_PAYMENTS_SQL})
SELECT g.case_number, g.benefit_claimed_id, g.benefit_name, paid.amount_paid, g.benefit_claimed_status,
       g.closed_reason
FROM g JOIN paid ON g.benefit_claimed_id = paid.benefit_claimed_id
WHERE paid.amount_paid > 0
  AND g.closed_reason IN ('Not a Legitimate Benefit', 'Duplicate Claim in the Administration System')
"""

# Roll-up chain over the enriched benefits (one row per claimant record), with
# window functions standing in for the grouped facts.
_ROLLUP_CTES = f"""
WITH {_GROUP_SQL}, {_CLASSIFY_SQL},
paid AS ({BENEFIT_MANUAL_PAYMENTS_SQL}),
cpt AS ({CASE_PAYMENT_TOTALS_SQL}),
o AS (
  SELECT c.benefit_claimed_id, c.case_number, c.row_no, c.benefit_name, c.benefit_category, c.policy, c.tier,
         c.add_key, c.add_key || '-' || c.tier AS sc_key, c.amount0 AS benefit_amount, c.sum_insured,
         paid.amount_paid, paid.manual_paid, paid.first_payment_date, paid.last_payment_date,
         cpt.last_processed_date, c.claim_type, c.open_status, c.case_type, c.case_status,
         c.date_reported AS notified, c.date_reported, {sql_parse_date("c.date_of_event")} AS date_of_event,
         {sql_parse_date("c.end_of_benefit_period")} AS end_of_benefit_period,
         {sql_parse_date("c.effective_date_of_claim_closure")} AS benefit_closure_date,
         c.benefit_period, c.waiting_period, c.waiting_units, c.pas_claim,
         CASE WHEN c.decision > DATE '2019-11-13' THEN NULL ELSE c.decision END AS decision,
         CASE WHEN c.decision > DATE '2019-11-13' THEN 'Pending' ELSE c.benefit_claimed_status END AS status,
         CASE WHEN c.decision > DATE '2019-11-13' THEN NULL ELSE c.closed_reason END AS closed_reason,
         CASE WHEN c.decision > DATE '2019-11-13' THEN NULL ELSE c.closed_reason_category END AS category
  FROM c JOIN paid ON c.benefit_claimed_id = paid.benefit_claimed_id
         LEFT JOIN cpt ON c.benefit_claimed_id = cpt.benefit_claimed_id),
oc AS (
  SELECT o.*, CASE WHEN status = 'Approved' THEN 'Admit' WHEN status = 'Denied' THEN 'Decline'
       WHEN status IN ('Pending', 'Under Assessment', 'Re-insurer Approval Required', 'Submitted for Approval',
                       'Trustee Referral Required', 'Trustee Referral Completed', 'Approval Rejected')
         THEN 'Under Assessment'
       WHEN status = 'Closed' THEN CASE category WHEN 'None' THEN 'Withdraw' WHEN 'Approved' THEN 'Admit'
                                                 WHEN 'Denied' THEN 'Decline' ELSE category END
       ELSE 'Needs Investigation' END AS outcome,
    count(*) OVER (PARTITION BY policy, claim_type) > 1 AS possible_duplicate,
    string_agg(case_number, ',' ORDER BY row_no) OVER (PARTITION BY policy, claim_type) AS dup_cases
  FROM o),
sn AS ({SCHEME_NAME_LOOKUP_SQL}),
dg AS ({LATEST_CASE_DIAGNOSIS_SQL}),
lab AS (
  SELECT oc.*,
    (CASE WHEN count(*) OVER (PARTITION BY sc_key) = 1 AND contains(benefit_name, 'Super Contribution')
               AND benefit_category = 'Group GSC'
          THEN 'SC DoE misaligned with Core/Additional Benefit - ' ELSE '' END)
    || (CASE WHEN count(*) OVER (PARTITION BY case_number, benefit_amount) > 1
             THEN 'Multiple BCs with the same Benefit Amount in the same Case - ' ELSE '' END)
    || (CASE WHEN bool_or(NOT coalesce(contains(benefit_name, 'Super Contribution'), false) AND benefit_amount = 1)
                    OVER (PARTITION BY case_number, date_of_event)
              AND bool_or(NOT coalesce(contains(benefit_name, 'Super Contribution'), false) AND benefit_amount <> 1)
                    OVER (PARTITION BY case_number, date_of_event)
             THEN '<Additional Benefit, Core Benefit> pair with $1 Sum Insured - ' ELSE '' END)
      AS sc_additional_exceptions
  FROM oc),
e AS (
  SELECT lab.*, lower(p.first_name) AS first_name, p.middle_name, lower(p.last_name) AS last_name,
         {sql_parse_date("p.birth_date")} AS birth_date, p.gender, p.scheme, sn.scheme_name,
         {sql_parse_date("p.date_joined_fund")} AS date_joined_fund, p.legacy_member AS legacy_claim_number,
         dg.cause
  FROM lab LEFT JOIN case_parties p ON lab.case_number = p.case_number
          LEFT JOIN sn ON p.scheme = sn.scheme_number
          LEFT JOIN dg ON lab.case_number = dg.case_number),
pre AS (SELECT * FROM e),
core AS (SELECT * FROM pre WHERE NOT coalesce(contains(benefit_name, 'Super Contribution'), false)),
s AS (SELECT sc_key, benefit_amount AS ba, sum_insured AS si, amount_paid AS ap FROM pre
      WHERE starts_with(benefit_name, 'Super Contribution')
      QUALIFY row_number() OVER (PARTITION BY case_number ORDER BY row_no) = 1),
a AS (SELECT sc_key, benefit_amount AS ba, sum_insured AS si, amount_paid AS ap FROM pre
      WHERE starts_with(benefit_name, 'Additional Super Contribution')
      QUALIFY row_number() OVER (PARTITION BY case_number ORDER BY row_no) = 1),
scr AS (
  SELECT core.*,
    (coalesce(core.benefit_amount, 0) + coalesce(s.ba, 0) + coalesce(a.ba, 0))::DECIMAL(18,2) AS ba_sc,
    (coalesce(core.sum_insured, 0) + coalesce(s.si, 0) + coalesce(a.si, 0))::DECIMAL(18,2) AS si_sc,
    (coalesce(core.amount_paid, 0) + coalesce(s.ap, 0) + coalesce(a.ap, 0))::DECIMAL(18,2) AS ap_sc
  FROM core LEFT JOIN s ON core.sc_key = s.sc_key LEFT JOIN a ON core.sc_key = a.sc_key),
f AS (
  SELECT *, coalesce(tier = 'Additional'
      AND max(tier) OVER (PARTITION BY case_number, add_key, outcome, decision)
          <> min(tier) OVER (PARTITION BY case_number, add_key, outcome, decision)
      AND outcome IN ('Admit', 'Decline', 'Withdraw'), false) AS removed
  FROM scr),
gone AS (SELECT add_key AS g_key, outcome AS g_outcome, tier AS g_tier, benefit_amount AS g_ba,
                sum_insured AS g_si, amount_paid AS g_ap FROM f WHERE removed),
ru AS (
  SELECT f.*, g_ba AS benefit_amount_add, g_outcome AS outcome_add,
    (coalesce(ba_sc, 0) + coalesce(g_ba, 0))::DECIMAL(18,2) AS benefit_amount_total,
    (coalesce(si_sc, 0) + coalesce(g_si, 0))::DECIMAL(18,2) AS sum_insured_total,
    (coalesce(ap_sc, 0) + coalesce(g_ap, 0))::DECIMAL(18,2) AS amount_paid_total
  FROM f LEFT JOIN gone ON f.add_key = g_key AND f.outcome = g_outcome AND f.tier <> g_tier
  WHERE NOT f.removed),
rd AS ({REPORT_RUN_DATE_SQL}),
cb AS (
  SELECT benefit_claimed_id, case_number, scheme, scheme_name, first_name, middle_name, last_name, birth_date,
         gender, claim_type, date_of_event, notified AS date_of_notification, date_reported,
         decision AS initial_decision, waiting_period, waiting_units, status AS benefit_claimed_status,
         closed_reason, category AS closed_reason_category, open_status, outcome, benefit_amount_total,
         sum_insured_total, amount_paid_total, first_payment_date, last_payment_date, last_processed_date,
         benefit_period, end_of_benefit_period, benefit_closure_date, date_joined_fund, cause,
         legacy_claim_number, possible_duplicate, dup_cases, sc_additional_exceptions,
         (SELECT run_date FROM rd) AS report_run_date
  FROM ru WHERE case_type = 'Claim' AND case_status <> 'Incomplete' AND notified <= DATE '2019-11-13')"""

SUPER_CONTRIBUTION_ROLLUP_SQL = _ROLLUP_CTES + """
SELECT benefit_claimed_id, benefit_amount, sum_insured, amount_paid, ba_sc AS benefit_amount_core_sc,
       si_sc AS sum_insured_core_sc, ap_sc AS amount_paid_core_sc
FROM scr
"""

ADDITIONAL_BENEFIT_ROLLUP_SQL = _ROLLUP_CTES + """
SELECT benefit_claimed_id, benefit_amount_add, outcome_add, benefit_amount_total, sum_insured_total,
       amount_paid_total
FROM ru
"""

BENEFIT_SCOPE_SQL = _ROLLUP_CTES + """
SELECT benefit_claimed_id, case_type, case_status, notified AS date_of_notification
FROM ru WHERE case_type = 'Claim' AND case_status <> 'Incomplete' AND notified <= DATE '2019-11-13'
"""

CASE_BENEFITS_BUILD_SQL = _ROLLUP_CTES + """
SELECT * FROM cb
"""

BENEFIT_ENRICH_SQL = _ROLLUP_CTES + """
SELECT benefit_claimed_id, case_number, first_name, middle_name, last_name, birth_date, gender, scheme, scheme_name,
       date_joined_fund, legacy_claim_number, cause
FROM e
"""

ADDITIONAL_ROLLUP_AUDIT_SQL = _ROLLUP_CTES + """
SELECT add_key, benefit_claimed_id, benefit_name, benefit_amount, benefit_amount_add, benefit_amount_total,
       status AS benefit_claimed_status, closed_reason, outcome, outcome_add, sc_additional_exceptions
FROM ru WHERE benefit_amount_add > 0
"""

BENEFIT_ROLLUP_PRECHECKS_SQL = f"""
WITH {_GROUP_SQL}, {_CLASSIFY_SQL},
k AS (SELECT *, add_key || '-' || tier AS sc_key, {sql_parse_date("date_of_event")} AS ev,
             NOT coalesce(contains(benefit_name, 'Super Contribution'), false) AS not_sc FROM c)
SELECT benefit_claimed_id,
    (CASE WHEN count(*) OVER (PARTITION BY sc_key) = 1 AND contains(benefit_name, 'Super Contribution')
               AND benefit_category = 'Group GSC'
          THEN 'SC DoE misaligned with Core/Additional Benefit - ' ELSE '' END)
    || (CASE WHEN count(*) OVER (PARTITION BY case_number, amount0) > 1
             THEN 'Multiple BCs with the same Benefit Amount in the same Case - ' ELSE '' END)
    || (CASE WHEN bool_or(not_sc AND amount0 = 1) OVER (PARTITION BY case_number, ev)
              AND bool_or(not_sc AND amount0 <> 1) OVER (PARTITION BY case_number, ev)
             THEN '<Additional Benefit, Core Benefit> pair with $1 Sum Insured - ' ELSE '' END)
      AS sc_additional_exceptions
FROM k
"""

CASE_EXCEPTION_SETS_SQL = f"""
WITH o AS ({ORPHAN_SIDE_PAYMENTS_SQL}), {_GROUP_SQL}, paid AS ({BENEFIT_MANUAL_PAYMENTS_SQL})
SELECT 'orphan_' || sheet AS exception, row_no, benefit_claimed_id, gross AS amount FROM o
UNION ALL
SELECT 'descoped_with_payment', g.row_no, g.benefit_claimed_id, paid.amount_paid
FROM g JOIN paid ON g.benefit_claimed_id = paid.benefit_claimed_id
WHERE paid.amount_paid > 0
  AND g.closed_reason IN ('Not a Legitimate Benefit', 'Duplicate Claim in the Administration System')
"""
