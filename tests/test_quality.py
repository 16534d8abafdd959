"""Quality rules and the bind survivorship on hand-built register rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from claimrecon.plans import bind

D = dt.date


def test_legacy_wins_notified_date_and_payments_add(spark):
    legacy_rows = spark.createDataFrame(
        [(11, "DII", D(2019, 1, 5), Decimal("100.00"), "Admitted", Decimal("10.000000"))],
        "member_number bigint, claim_type string, date_notified date, amount_paid decimal(18,2), outcome string, "
        "sum_insured decimal(22,6)")
    for c, t in (("scheme_number", "string"), ("scheme_name", "string"), ("name", "string"), ("gender", "string"),
                 ("date_of_birth", "date"), ("date_incurred", "date"), ("decision_date", "date"),
                 ("waiting_period", "int"), ("reason_for_closure", "string"), ("finalised_date", "date"),
                 ("cause_of_claim", "string"), ("gsc_benefit_period", "string"), ("end_of_benefit_period", "date"),
                 ("date_joined_fund", "date"), ("first_payment_date", "date"), ("last_payment_date", "date"),
                 ("processed_date", "date")):
        legacy_rows = legacy_rows.selectExpr("*", f"cast(null as {t}) as {c}")
    crosswalk = spark.createDataFrame([("11,SC/IP", "BC1", None, 1)], "key1 string, key2_bc string, new_bc string, row_no bigint")
    case = spark.createDataFrame(
        [("BC1", D(2019, 2, 1), None, "Under Assessment", Decimal("5.00")),
         ("BC2", D(2019, 3, 1), Decimal("7.00"), "Admit", Decimal("8.00"))],
        "benefit_claimed_id string, date_of_notification date, amount_paid_total decimal(18,2), outcome string, "
        "benefit_amount_total decimal(18,2)")
    for c, t in (("scheme", "string"), ("scheme_name", "string"), ("birth_date", "date"), ("date_of_event", "date"),
                 ("date_reported", "date"), ("initial_decision", "date"), ("waiting_period", "int"),
                 ("waiting_units", "string"), ("closed_reason", "string"), ("benefit_closure_date", "date"),
                 ("cause", "string"), ("gender", "string"), ("first_payment_date", "date"),
                 ("last_payment_date", "date"), ("first_name", "string"), ("last_name", "string"),
                 ("legacy_claim_number", "string"), ("benefit_period", "string"), ("end_of_benefit_period", "date"),
                 ("date_joined_fund", "date"), ("last_processed_date", "date"), ("claim_type", "string"),
                 ("sc_additional_exceptions", "string"), ("report_run_date", "date")):
        case = case.selectExpr("*", f"cast(null as {t}) as {c}")
    run_date = spark.createDataFrame([(D(2019, 11, 14),)], "run_date date")
    register = bind.BindJob(legacy_rows, crosswalk, case, run_date).register
    rows = {r.bcid: r for r in register.collect()}
    assert rows["BC1"].amount_paid == Decimal("100.00")
    assert rows["BC1"].date_notified == D(2019, 1, 5) == rows["BC1"].date_reported
    assert rows["BC1"].outcome == "Under Assessment" and rows["BC1"].member_number == "11"
    assert rows["BC1"].waiting_units == "Days" and rows["BC1"].benefit_amount == Decimal("5.000000")
    assert rows["BC2"].member_number is None and rows["BC2"].name == "na,na"
    empty = bind.BindJob(legacy_rows.limit(0), crosswalk, case, run_date).register
    assert sorted(r.bcid for r in empty.collect()) == ["BC1", "BC2"]
    assert empty.schema == register.schema


def test_outcome_conflicts_compare_in_case_wording(spark):
    legacy_rows = spark.createDataFrame(
        [(1, "DII", "Admitted"), (2, "TPD", "Declined"), (3, "DII", None)],
        "member_number bigint, claim_type string, outcome string")
    crosswalk = spark.createDataFrame(
        [("1", "DII", "BC1"), ("2", "TPD", "BC2"), ("3", "DII", "BC3")], "member_number string, claim_type string, bcid string")
    case = spark.createDataFrame([("BC1", "Admit"), ("BC2", "Withdraw"), ("BC3", "Admit")],
                                 "benefit_claimed_id string, outcome string")
    got = [tuple(r) for r in bind.outcome_conflicts(legacy_rows, crosswalk, case).collect()]
    assert got == [("2", "TPD", "BC2", "Decline", "Withdraw")]
