"""Bind job: merge legacy claims and case benefits into the 29-column claim register.

Legacy claims reach case benefits through a crosswalk of legacy keys to
benefit ids.  Each register field follows a survivorship policy (case over
legacy, legacy over case, sum, earliest, latest or one source only), written
out field by field in ``legacy_case_merge``.  Case benefits that no legacy
claim links to are appended afterwards.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrecon.operators.relational import once_per_row, one_row_constant, zero_if_null

MONEY = "decimal(18,2)"
BENEFIT_AMOUNT = "decimal(22,6)"

REGISTER_COLUMNS = (
    "scheme_number", "scheme_name", "member_number", "bcid", "legacy_claim_number_cv", "name", "gender",
    "date_of_birth", "claim_type", "date_of_event", "date_notified", "date_reported", "decision_date",
    "waiting_period", "waiting_units", "benefit_amount", "outcome", "closed_reason", "closed_date",
    "claim_cause", "gsc_benefit_period", "end_of_benefit_period", "date_joined_fund", "amount_paid",
    "first_payment_date", "last_payment_date", "processed_date", "report_run_date", "sc_additional_exceptions",
)

# Crosswalk claim-type codes that differ from the legacy claim types.
CROSSWALK_TYPE_CODES = {"DTH": "Death with TI", "SC/IP": "DII"}

# Legacy outcome labels and their case-system equivalents.
LEGACY_OUTCOME_LABELS = {
    "Admitted": "Admit",
    "Declined": "Decline",
    "Withdrawn": "Withdraw",
    "Open": "Needs Investigation",
    "Contradictory Outcome": "Needs Investigation",
}


def _recode(c: F.Column, mapping: dict[str, str]) -> F.Column:
    expr = None
    for old, new in mapping.items():
        expr = F.when(c == old, F.lit(new)) if expr is None else expr.when(c == old, F.lit(new))
    return expr.otherwise(c)


def unify_death_type(c: F.Column) -> F.Column:
    """The case system's ``Death`` is the legacy ``Death with TI``."""
    return F.when(c == "Death", F.lit("Death with TI")).otherwise(c)


def crosswalk_clean(crosswalk: DataFrame) -> DataFrame:
    """Crosswalk rows as (member number, claim type, benefit id); the new id wins over the old."""
    rows = once_per_row(crosswalk)
    parts = F.split(F.col("key1"), ",", -1)
    return rows.select(
        "row_no",
        parts[0].alias("member_number"),
        _recode(F.try_element_at(parts, F.lit(2)), CROSSWALK_TYPE_CODES).alias("claim_type"),
        F.coalesce("new_bc", "key2_bc").alias("bcid"),
    )


def legacy_case_merge(
    legacy: DataFrame, crosswalk: DataFrame, case: DataFrame, run_date: DataFrame, keep_labels: bool = False
) -> DataFrame:
    """Register rows for legacy claims, each joined to its crosswalked case benefits.

    ``run_date`` is the one-row frame of the case extract's run date.  The
    case system's roll-up labels are blank on merged rows unless ``keep_labels``.
    """
    lg = legacy.select(*[F.col(c).alias(f"l_{c}") for c in legacy.columns]).withColumn(
        "l_member_text", F.col("l_member_number").cast("string")
    )
    xw = crosswalk.select(
        F.col("member_number").alias("x_member"), F.col("claim_type").alias("x_type"), F.col("bcid")
    )
    cs = case.select(*[F.col(c).alias(f"c_{c}") for c in case.columns])
    # Benefits join the crosswalk first: most legacy claims have no benefit id, and as nulls they would share one task.
    linked = xw.join(cs, xw["bcid"] == cs["c_benefit_claimed_id"], "left")
    out = lg.join(linked, (lg["l_member_text"] == linked["x_member"]) & (lg["l_claim_type"] == linked["x_type"]), "left")
    out = one_row_constant(out, run_date.select(F.col("run_date").alias("report_run_date")))
    notified = F.coalesce("l_date_notified", "c_date_of_notification")
    return out.select(
        F.coalesce("c_scheme", "l_scheme_number").alias("scheme_number"),
        F.coalesce("c_scheme_name", "l_scheme_name").alias("scheme_name"),
        F.col("l_member_text").alias("member_number"),
        "bcid",
        F.lit(None).cast("string").alias("legacy_claim_number_cv"),
        F.col("l_name").alias("name"),
        F.coalesce("l_gender", "c_gender").alias("gender"),
        F.coalesce("c_birth_date", "l_date_of_birth").alias("date_of_birth"),
        F.col("l_claim_type").alias("claim_type"),
        F.coalesce("c_date_of_event", "l_date_incurred").alias("date_of_event"),
        notified.alias("date_notified"),
        notified.alias("date_reported"),
        F.coalesce("l_decision_date", "c_initial_decision").alias("decision_date"),
        F.coalesce("c_waiting_period", "l_waiting_period").alias("waiting_period"),
        F.coalesce(F.col("c_waiting_units"), F.lit("Days")).alias("waiting_units"),
        F.coalesce(F.col("c_benefit_amount_total").cast(BENEFIT_AMOUNT), F.col("l_sum_insured")).cast(BENEFIT_AMOUNT).alias("benefit_amount"),
        F.coalesce("c_outcome", "l_outcome").alias("outcome"),
        F.coalesce("c_closed_reason", "l_reason_for_closure").alias("closed_reason"),
        F.greatest("c_benefit_closure_date", "l_finalised_date").alias("closed_date"),
        F.coalesce("c_cause", "l_cause_of_claim").alias("claim_cause"),
        F.col("l_gsc_benefit_period").alias("gsc_benefit_period"),
        F.col("l_end_of_benefit_period").alias("end_of_benefit_period"),
        F.col("l_date_joined_fund").alias("date_joined_fund"),
        (zero_if_null("l_amount_paid") + zero_if_null("c_amount_paid_total")).cast(MONEY).alias("amount_paid"),
        F.least("l_first_payment_date", "c_first_payment_date").alias("first_payment_date"),
        F.greatest("l_last_payment_date", "c_last_payment_date").alias("last_payment_date"),
        F.col("l_processed_date").alias("processed_date"),
        "report_run_date",
        (F.coalesce(F.col("c_sc_additional_exceptions"), F.lit("")) if keep_labels else F.lit("")).alias(
            "sc_additional_exceptions"
        ),
    )


def case_outcome_label(outcome: F.Column) -> F.Column:
    """A legacy outcome label in case-system wording."""
    return _recode(outcome, LEGACY_OUTCOME_LABELS)


def outcome_label_harmonize(merged: DataFrame) -> DataFrame:
    """Legacy outcome labels in case-system wording; ``Death`` becomes ``Death with TI``."""
    return merged.withColumns(
        {
            "outcome": case_outcome_label(F.col("outcome")),
            "claim_type": unify_death_type(F.col("claim_type")),
        }
    )


def case_register_rows(case: DataFrame) -> DataFrame:
    """Case benefits shaped as register rows (member number null)."""
    name = F.lower(F.concat(F.coalesce("first_name", F.lit("NA")), F.lit(","), F.coalesce("last_name", F.lit("NA"))))
    return case.select(
        F.col("scheme").alias("scheme_number"),
        "scheme_name",
        F.lit(None).cast("string").alias("member_number"),
        F.col("benefit_claimed_id").alias("bcid"),
        F.col("legacy_claim_number").alias("legacy_claim_number_cv"),
        name.alias("name"),
        "gender",
        F.col("birth_date").alias("date_of_birth"),
        "claim_type",
        "date_of_event",
        F.col("date_of_notification").alias("date_notified"),
        "date_reported",
        F.col("initial_decision").alias("decision_date"),
        "waiting_period",
        "waiting_units",
        F.col("benefit_amount_total").cast(BENEFIT_AMOUNT).alias("benefit_amount"),
        "outcome",
        "closed_reason",
        F.col("benefit_closure_date").alias("closed_date"),
        F.col("cause").alias("claim_cause"),
        F.col("benefit_period").alias("gsc_benefit_period"),
        "end_of_benefit_period",
        "date_joined_fund",
        F.col("amount_paid_total").cast(MONEY).alias("amount_paid"),
        "first_payment_date",
        "last_payment_date",
        F.col("last_processed_date").alias("processed_date"),
        "report_run_date",
        "sc_additional_exceptions",
    )


def case_only_append(harmonized: DataFrame, case: DataFrame) -> DataFrame:
    """Append case benefits that no merged legacy claim links to (by benefit id)."""
    linked = harmonized.where(F.col("bcid").isNotNull()).select(F.col("bcid").alias("_linked"))
    unlinked = case.join(linked, case["benefit_claimed_id"] == linked["_linked"], "left_anti")
    rows = harmonized.select(*REGISTER_COLUMNS).unionByName(case_register_rows(unlinked))
    return rows.withColumn("claim_type", unify_death_type(F.col("claim_type")))


def outcome_conflicts(legacy: DataFrame, crosswalk: DataFrame, case: DataFrame) -> DataFrame:
    """Crosswalked claims whose legacy outcome (in case wording) differs from the case outcome.

    The register keeps the case outcome for such claims; this lists the
    disagreements for review.  Claims where either side has no outcome are
    not conflicts.
    """
    lg = legacy.select(
        F.col("member_number").cast("string").alias("member_number"),
        "claim_type",
        case_outcome_label(F.col("outcome")).alias("legacy_outcome"),
    )
    xw = crosswalk.select(F.col("member_number").alias("_x_member"), F.col("claim_type").alias("_x_type"), "bcid")
    cs = case.select(F.col("benefit_claimed_id").alias("_c_id"), F.col("outcome").alias("case_outcome"))
    linked = lg.join(xw, (lg["member_number"] == xw["_x_member"]) & (lg["claim_type"] == xw["_x_type"]))
    both = linked.join(cs, linked["bcid"] == cs["_c_id"])
    return both.where(F.col("legacy_outcome") != F.col("case_outcome")).select(
        "member_number", "claim_type", "bcid", "legacy_outcome", "case_outcome"
    )


class BindJob:
    """Legacy claims + crosswalk + case benefits -> claim register (built on first use)."""

    def __init__(
        self, legacy: DataFrame, crosswalk: DataFrame, case: DataFrame, run_date: DataFrame, keep_labels: bool = False
    ):
        self.keep_labels = keep_labels
        self.legacy = legacy
        self.raw_crosswalk = crosswalk
        self.case = case
        self.run_date = run_date

    @cached_property
    def crosswalk(self) -> DataFrame:
        return crosswalk_clean(self.raw_crosswalk)

    @cached_property
    def merged(self) -> DataFrame:
        return legacy_case_merge(self.legacy, self.crosswalk, self.case, self.run_date, self.keep_labels)

    @cached_property
    def harmonized(self) -> DataFrame:
        return outcome_label_harmonize(self.merged)

    @cached_property
    def register(self) -> DataFrame:
        return case_only_append(self.harmonized, self.case).select(*REGISTER_COLUMNS)


# --------------------------------------------------------------------------- reference SQL

CROSSWALK_CLEAN_SQL = """
SELECT DISTINCT ON (row_no) row_no, string_split(key1, ',')[1] AS member_number,
  CASE string_split(key1, ',')[2] WHEN 'DTH' THEN 'Death with TI' WHEN 'SC/IP' THEN 'DII'
       ELSE string_split(key1, ',')[2] END AS claim_type,
  coalesce(new_bc, key2_bc) AS bcid
FROM crosswalk
"""


def _register_sql() -> str:
    """CTEs for the register over the legacy and case reference statements."""
    from claimrecon.plans.cases import CASE_BENEFITS_BUILD_SQL, REPORT_RUN_DATE_SQL
    from claimrecon.plans.legacy import LEGACY_CLAIMS_BUILD_SQL

    return f"""
WITH lc AS ({LEGACY_CLAIMS_BUILD_SQL}), cb AS ({CASE_BENEFITS_BUILD_SQL}), rd AS ({REPORT_RUN_DATE_SQL}),
xw AS ({CROSSWALK_CLEAN_SQL}),
m AS (
  SELECT coalesce(c.scheme, l.scheme_number) AS scheme_number, coalesce(c.scheme_name, l.scheme_name) AS scheme_name,
    l.member_number::VARCHAR AS member_number, xw.bcid, NULL::VARCHAR AS legacy_claim_number_cv, l.name,
    coalesce(l.gender, c.gender) AS gender, coalesce(c.birth_date, l.date_of_birth) AS date_of_birth,
    l.claim_type, coalesce(c.date_of_event, l.date_incurred) AS date_of_event,
    coalesce(l.date_notified, c.date_of_notification) AS date_notified,
    coalesce(l.date_notified, c.date_of_notification) AS date_reported,
    coalesce(l.decision_date, c.initial_decision) AS decision_date,
    coalesce(c.waiting_period, l.waiting_period) AS waiting_period,
    coalesce(c.waiting_units, 'Days') AS waiting_units,
    coalesce(c.benefit_amount_total::DECIMAL(22,6), l.sum_insured)::DECIMAL(22,6) AS benefit_amount,
    coalesce(c.outcome, l.outcome) AS outcome, coalesce(c.closed_reason, l.reason_for_closure) AS closed_reason,
    greatest(c.benefit_closure_date, l.finalised_date) AS closed_date,
    coalesce(c.cause, l.cause_of_claim) AS claim_cause, l.gsc_benefit_period, l.end_of_benefit_period,
    l.date_joined_fund, (coalesce(l.amount_paid, 0) + coalesce(c.amount_paid_total, 0))::DECIMAL(18,2) AS amount_paid,
    least(l.first_payment_date, c.first_payment_date) AS first_payment_date,
    greatest(l.last_payment_date, c.last_payment_date) AS last_payment_date,
    l.processed_date, (SELECT run_date FROM rd) AS report_run_date, '' AS sc_additional_exceptions
  FROM lc l LEFT JOIN xw ON l.member_number::VARCHAR = xw.member_number AND l.claim_type = xw.claim_type
            LEFT JOIN cb c ON xw.bcid = c.benefit_claimed_id),
h AS (
  SELECT * REPLACE (
    CASE outcome WHEN 'Admitted' THEN 'Admit' WHEN 'Declined' THEN 'Decline' WHEN 'Withdrawn' THEN 'Withdraw'
                 WHEN 'Open' THEN 'Needs Investigation' WHEN 'Contradictory Outcome' THEN 'Needs Investigation'
                 ELSE outcome END AS outcome,
    CASE WHEN claim_type = 'Death' THEN 'Death with TI' ELSE claim_type END AS claim_type)
  FROM m),
app AS (
  SELECT scheme, scheme_name, NULL::VARCHAR, benefit_claimed_id, legacy_claim_number,
    lower(coalesce(first_name, 'NA') || ',' || coalesce(last_name, 'NA')), gender, birth_date, claim_type,
    date_of_event, date_of_notification, date_reported, initial_decision, waiting_period, waiting_units,
    benefit_amount_total::DECIMAL(22,6), outcome, closed_reason, benefit_closure_date, cause, benefit_period,
    end_of_benefit_period, date_joined_fund, amount_paid_total::DECIMAL(18,2), first_payment_date,
    last_payment_date, last_processed_date, report_run_date, sc_additional_exceptions
  FROM cb WHERE benefit_claimed_id NOT IN (SELECT bcid FROM h WHERE bcid IS NOT NULL)),
reg AS (
  SELECT * REPLACE (CASE WHEN claim_type = 'Death' THEN 'Death with TI' ELSE claim_type END AS claim_type)
  FROM (SELECT * FROM h UNION ALL SELECT * FROM app))"""


LEGACY_CASE_MERGE_SQL = _register_sql() + "\nSELECT * FROM m\n"

OUTCOME_LABEL_HARMONIZE_SQL = _register_sql() + "\nSELECT bcid, member_number, claim_type, outcome FROM h\n"

CASE_ONLY_APPEND_SQL = _register_sql() + """
SELECT bcid, member_number, name, claim_type, legacy_claim_number_cv, benefit_amount, amount_paid, outcome FROM reg
"""

CLAIM_REGISTER_BUILD_SQL = _register_sql() + "\nSELECT * FROM reg\n"

LEGACY_CASE_OUTCOME_CONFLICTS_SQL = _register_sql() + """
, lx AS (
  SELECT l.member_number::VARCHAR AS member_number, l.claim_type, xw.bcid,
    CASE l.outcome WHEN 'Admitted' THEN 'Admit' WHEN 'Declined' THEN 'Decline' WHEN 'Withdrawn' THEN 'Withdraw'
                   WHEN 'Open' THEN 'Needs Investigation' WHEN 'Contradictory Outcome' THEN 'Needs Investigation'
                   ELSE l.outcome END AS legacy_outcome
  FROM lc l JOIN xw ON l.member_number::VARCHAR = xw.member_number AND l.claim_type = xw.claim_type)
SELECT lx.member_number, lx.claim_type, lx.bcid, lx.legacy_outcome, c.outcome AS case_outcome
FROM lx JOIN cb c ON lx.bcid = c.benefit_claimed_id
WHERE lx.legacy_outcome <> c.outcome
"""
