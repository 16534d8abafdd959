"""Declared schemas of the raw extracts.

Dates stay text here because the reports print them as day-first text with
junk values; the jobs parse them with ``functions.dates``.  Money is
``decimal(18,2)`` so totals do not depend on summation order.  ``row_no`` is
the record's position in its source extract ("first" means smallest).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DateType()
MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EXTRACT_SCHEMAS: dict[str, T.StructType] = {
    "open_claims": _schema(
        ("scheme_number", S), ("scheme_name", S), ("member_number", L), ("claim_type", S),
        ("first_name", S), ("last_name", S), ("date_of_birth", S), ("gender", S),
        ("date_joined_fund", S), ("occupation_class", S), ("hazardous_occupation", S),
        ("date_incurred", S), ("waiting_period", I), ("gsc_benefit_period", S),
        ("end_of_benefit_period", S), ("expected_closure_date", S), ("monthly_sum_insured", MONEY),
        ("annual_sum_insured", MONEY), ("death_sum_insured", MONEY), ("tpd_sum_insured", MONEY),
        ("trauma_sum_insured", MONEY), ("source_of_claim", S), ("date_notified", S),
        ("indexation", S), ("possibly_reopened", S), ("report_run_date", S), ("report", S), ("row_no", L),
    ),
    "closed_claims": _schema(
        ("policy_number", S), ("policy_name", S), ("member_number", L), ("claim_type", S),
        ("customer_name", S), ("gender", S), ("date_of_birth", S), ("date_of_claim", S),
        ("date_notified", S), ("decision_date", S), ("finalised_date", S), ("insured_amount", MONEY),
        ("total_gross_payment", MONEY), ("cause_of_claim", S), ("decision", S),
        ("reason_for_closure", S), ("product", S), ("pay_from_source", S), ("row_no", L),
    ),
    "feed_claims": _schema(
        ("member_number", S), ("feed", S), ("claim_type", S), ("event_date", D), ("notified_date", D),
        ("decision_date", D), ("status", S), ("amount_paid", MONEY), ("sum_insured", MONEY), ("row_no", L),
    ),
    "code_maps": _schema(
        ("map", S), ("code", S), ("decision", S), ("closure_reason", S), ("value", S), ("row_no", L),
    ),
    "benefits": _schema(
        ("benefit_claimed_id", S), ("case_number", S), ("created_date", S), ("business_type", S),
        ("case_type", S), ("case_status", S), ("policy", S), ("benefit_name", S),
        ("benefit_category", S), ("benefit_amount", MONEY), ("sum_insured", MONEY),
        ("benefit_claimed_status", S), ("closed_reason", S), ("closed_reason_category", S),
        ("date_of_event", S), ("date_of_notification", S), ("initial_decision", S),
        ("end_of_benefit_period", S), ("effective_date_of_claim_closure", S), ("benefit_period", S),
        ("waiting_period", I), ("waiting_units", S), ("pas_claim", S), ("row_no", L),
    ),
    "case_parties": _schema(
        ("case_number", S), ("salutation", S), ("first_name", S), ("middle_name", S), ("last_name", S),
        ("birth_date", S), ("gender", S), ("policy", S), ("scheme", S), ("super_fund_member", S),
        ("legacy_member", S), ("date_joined_fund", S), ("row_no", L),
    ),
    "payments": _schema(
        ("payment_name", S), ("status", S), ("processed_date", S), ("paid_start", S),
        ("paid_through", S), ("date_from", S), ("date_to", S), ("created_date", S), ("row_no", L),
    ),
    "payment_lines": _schema(
        ("payment_name", S), ("benefit_claimed_id", S), ("amount", MONEY), ("start", S),
        ("through", S), ("processed_date", S), ("row_no", L),
    ),
    "diagnoses": _schema(
        ("case_number", S), ("type", S), ("start_date", S), ("created_date", S),
        ("medical_code", S), ("medical_code_description", S), ("row_no", L),
    ),
    "payment_extracts": _schema(
        ("source", S), ("reference", S), ("scheme_number", S), ("member_number", L),
        ("payment_type", S), ("status", S), ("processed_date", S), ("start", S), ("end", S),
        ("gross_amount", MONEY), ("net_amount", MONEY), ("tax_amount", MONEY), ("row_no", L),
    ),
    "member_records": _schema(
        ("policy_number", S), ("date_joined_fund", S), ("occupation_class", S),
        ("date_of_birth", S), ("gender", S), ("row_no", L),
    ),
    "member_particulars": _schema(
        ("member_number", L), ("effective_date", D), ("state_of_residence", S), ("member_category", S),
        ("annual_salary", MONEY), ("row_no", L),
    ),
    "report_lines": _schema(("row_no", L), ("report", S), ("file", S), ("line_no", L), ("text", S)),
    "case_report_lines": _schema(("row_no", L), ("report", S), ("file", S), ("line_no", L), ("text", S)),
    "claimants": _schema(
        ("row_no", L), ("system", S), ("claim_key", S), ("full_name", S), ("birth_date", D), ("claim_type", S),
        ("event_date", D),
    ),
    "crosswalk": _schema(("key1", S), ("key2_bc", S), ("new_bc", S), ("row_no", L)),
}

# Text columns of each extract that hold dates (validated by the date audit).
DATE_TEXT_COLUMNS: dict[str, tuple[str, ...]] = {
    "open_claims": ("date_of_birth", "date_joined_fund", "date_incurred", "end_of_benefit_period",
                    "expected_closure_date", "date_notified", "report_run_date"),
    "closed_claims": ("date_of_birth", "date_of_claim", "date_notified", "decision_date", "finalised_date"),
    "benefits": ("created_date", "date_of_event", "date_of_notification", "initial_decision",
                 "end_of_benefit_period", "effective_date_of_claim_closure"),
    "case_parties": ("birth_date", "date_joined_fund"),
    "payments": ("processed_date", "paid_start", "paid_through", "date_from", "date_to", "created_date"),
    "payment_lines": ("start", "through", "processed_date"),
    "diagnoses": ("start_date", "created_date"),
    "payment_extracts": ("processed_date", "start", "end"),
    "member_records": ("date_joined_fund", "date_of_birth"),
}
