"""Case job rules on hand-built benefits (the rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from claimrecon.params import DEFAULT
from claimrecon.plans import cases
from helpers import extract

D = dt.date
END = DEFAULT.case_end


def benefit(row_no, name, amount, status="Approved", event="01/01/2019", decision="01/07/2019", **kw):
    row = {
        "benefit_claimed_id": f"BC{row_no:010d}", "case_number": kw.pop("case", "C1"), "business_type": "Group",
        "case_type": "Claim", "case_status": "Open", "policy": "P1", "benefit_name": name,
        "benefit_category": kw.pop("category", "Group GSC"), "benefit_amount": Decimal(str(amount)),
        "benefit_claimed_status": status, "date_of_event": event, "date_of_notification": "01/02/2019",
        "initial_decision": decision, "row_no": row_no,
    }
    row.update(kw)
    return row


def rolled(spark, rows, manual_rows=()):
    stripped = cases.benefit_trailer_strip(extract(spark, "benefits", rows))
    group = cases.group_benefits(stripped)
    empty_lines = extract(spark, "payment_lines", [])
    totals = cases.case_payment_totals(empty_lines, extract(spark, "payments", []), stripped, DEFAULT.cutover, END)
    manual = cases.manual_sheets_conform(extract(spark, "payment_extracts", list(manual_rows)))
    paid = cases.attach_payments(group, totals, cases.manual_payment_totals(manual))
    out = cases.benefit_outcome(cases.benefit_rollback_as_of(cases.benefit_classify(paid), END))
    pre = cases.benefit_rollup_prechecks(out)
    return pre, cases.additional_benefit_rollup(cases.super_contribution_rollup(pre))


def test_one_dollar_core_absorbs_its_additional_benefit(spark):
    pre, out = rolled(spark, [benefit(1, "Income Protection", 1), benefit(2, "Additional Income Protection", 1000)])
    rows = out.collect()
    assert len(rows) == 1
    assert rows[0].benefit_claimed_id == "BC0000000001"
    assert rows[0].benefit_amount_total == Decimal("1001.00")
    assert rows[0].date_reported == D(2019, 2, 1)
    labels = {r.benefit_claimed_id: r.sc_additional_exceptions for r in pre.collect()}
    assert labels["BC0000000001"] == "<Additional Benefit, Core Benefit> pair with $1 Sum Insured - "


def test_two_additional_benefits_give_two_rows(spark):
    _, out = rolled(spark, [benefit(1, "Life Cover", 100, category="Death"),
                            benefit(2, "Additional Life Cover", 10, category="Death"),
                            benefit(3, "Additional Life Cover", 20, category="Death")])
    totals = sorted(r.benefit_amount_total for r in out.collect())
    assert totals == [Decimal("110.00"), Decimal("120.00")]


def test_first_super_contribution_of_a_case_rolls_into_its_key(spark):
    pre, out = rolled(spark, [
        benefit(1, "Income Protection", 500),
        benefit(2, "Super Contribution - Income Protection", 50),
        benefit(3, "Super Contribution - Income Protection", 70),
        benefit(4, "Group GSC Super Contribution", 9, event="02/02/2019"),
    ])
    rows = {r.benefit_claimed_id: r for r in out.collect()}
    assert set(rows) == {"BC0000000001"}
    assert rows["BC0000000001"].benefit_amount_total == Decimal("550.00")
    labels = {r.benefit_claimed_id: r.sc_additional_exceptions for r in pre.collect()}
    assert labels["BC0000000004"] == "SC DoE misaligned with Core/Additional Benefit - "


def test_late_decisions_roll_back_to_pending(spark):
    day_after = (END + dt.timedelta(days=1)).strftime("%d/%m/%Y")
    stripped = cases.benefit_trailer_strip(extract(spark, "benefits", [
        benefit(1, "Life Cover", 10, status="Closed", decision=day_after, closed_reason="Paid",
                closed_reason_category="Approved"),
        benefit(2, "Life Cover", 11, status="Closed", decision="01/01/2019", closed_reason_category="None"),
    ]))
    classified = cases.benefit_classify(stripped)
    out = {r.benefit_claimed_id: r for r in cases.benefit_outcome(cases.benefit_rollback_as_of(classified, END)).collect()}
    late = out["BC0000000001"]
    assert (late.benefit_claimed_status, late.outcome, late.open_status) == ("Pending", "Under Assessment", "Closed")
    assert late.closed_reason is None and late.initial_decision is None
    assert out["BC0000000002"].outcome == "Withdraw"


def test_manual_payment_with_spaces_is_neither_orphan_nor_added(spark):
    rows = [benefit(1, "Life Cover", 10)]
    manual_rows = [
        {"source": "adhoc_sep", "reference": "BC 0000000001", "gross_amount": Decimal("5.00"), "start": "43647",
         "row_no": 10},
        {"source": "adhoc_sep", "reference": "BC0000000001", "gross_amount": None, "start": "1/07/2019", "row_no": 11},
        {"source": "finance_sep", "reference": "BC0000000001", "gross_amount": Decimal("7.00"), "row_no": 12},
        {"source": "finance_sep", "reference": "N/A", "gross_amount": Decimal("1.00"), "row_no": 13},
        {"source": "finance_sep", "reference": "BC9", "gross_amount": Decimal("2.00"), "row_no": 14},
    ]
    stripped = cases.benefit_trailer_strip(extract(spark, "benefits", rows))
    manual = cases.manual_sheets_conform(extract(spark, "payment_extracts", manual_rows))
    orphans = [r.row_no for r in cases.orphan_side_payments(manual, stripped).collect()]
    assert orphans == [14]
    paid = cases.attach_payments(cases.group_benefits(stripped),
                                 cases.case_payment_totals(extract(spark, "payment_lines", []),
                                                           extract(spark, "payments", []), stripped,
                                                           DEFAULT.cutover, END),
                                 cases.manual_payment_totals(manual)).collect()[0]
    assert paid.manual_paid == Decimal("7.00") and paid.amount_paid == Decimal("7.00")
    assert paid.first_payment_date == D(2019, 7, 1)


def test_diagnosis_without_dates_gives_no_cause(spark):
    diag = extract(spark, "diagnoses", [
        {"case_number": "C1", "type": "Primary", "medical_code": "DX1", "row_no": 1},
        {"case_number": "C2", "type": "Primary", "start_date": "01/01/2019", "medical_code_description": "d2",
         "row_no": 2},
        {"case_number": "C2", "type": "Cause of Death", "created_date": "01/01/2019", "medical_code": "DX3",
         "row_no": 3},
        {"case_number": "C2", "type": "primary", "start_date": "01/01/2020", "medical_code": "DX4", "row_no": 4},
    ])
    got = {r.case_number: r.cause for r in cases.latest_case_diagnosis(diag).collect()}
    assert got == {"C2": "d2"}


def test_run_date_comes_from_the_trailer(spark):
    rows = [benefit(1, "Life Cover", 1),
            {"benefit_claimed_id": "Generated By: Reporting as at 14/11/2019 6:02 AM", "row_no": 2},
            {"benefit_claimed_id": "Total Records: 1", "row_no": 3}]
    df = extract(spark, "benefits", rows)
    assert cases.report_run_date(df).collect()[0].run_date == D(2019, 11, 14)
    assert cases.benefit_trailer_strip(df).count() == 1


def test_optional_corrections(spark):
    manual = cases.manual_sheets_conform(extract(spark, "payment_extracts", [
        {"source": "adhoc_sep", "reference": " BC1 ", "gross_amount": Decimal("5.00"), "row_no": 1}]))
    exact = {r.benefit_claimed_id: r.manual_paid for r in cases.manual_payment_totals(manual).collect()}
    stripped = {r.benefit_claimed_id: r.manual_paid for r in cases.manual_payment_totals(manual, True).collect()}
    assert exact == {" BC1 ": Decimal("5.00")} and stripped == {"BC1": Decimal("5.00")}


def corrected(spark, rows):
    stripped = cases.benefit_trailer_strip(extract(spark, "benefits", rows))
    group = cases.group_benefits(stripped)
    totals = cases.case_payment_totals(extract(spark, "payment_lines", []), extract(spark, "payments", []),
                                       stripped, DEFAULT.cutover, END)
    manual = cases.manual_sheets_conform(extract(spark, "payment_extracts", []))
    paid = cases.attach_payments(group, totals, cases.manual_payment_totals(manual))
    out = cases.benefit_outcome(cases.benefit_rollback_as_of(cases.benefit_classify(paid), END))
    sc = cases.super_contribution_rollup_corrected(out)
    return out, sc, cases.additional_benefit_rollup_corrected(sc)


def test_corrected_rollups_count_every_rider_once(spark):
    rows = [
        benefit(1, "Income Protection", 500),
        benefit(2, "Super Contribution - Income Protection", 50),
        benefit(3, "Super Contribution - Income Protection", 70),
        benefit(4, "Additional Income Protection", 10),
        benefit(5, "Additional Income Protection", 20),
        benefit(6, "Additional Super Contribution - Income Protection", 3),
        benefit(7, "Super Contribution - Income Protection", 9, event="05/05/2019"),
    ]
    base, sc, out = corrected(spark, rows)
    got = {r.benefit_claimed_id: r.benefit_amount_total for r in out.collect()}
    # 500 + 50 + 70, plus the two Additional rows (10 + 20) and their rider (3), credited once.
    assert got == {"BC0000000001": Decimal("653.00")}
    unmatched = [r.benefit_claimed_id for r in cases.unmatched_super_contributions(base).collect()]
    assert unmatched == ["BC0000000007"]


def test_labels_ignore_a_second_claimant_record(spark):
    """One benefit of a case with two claimant records is no twin of itself."""
    pre, _ = rolled(spark, [benefit(1, "Income Protection", 1000)])
    case = pre.first().case_number
    parties = extract(spark, "case_parties", [
        {"case_number": case, "first_name": name, "row_no": i} for i, name in enumerate(("Ann", "Anne"))])
    schemes = cases.scheme_name_lookup(extract(spark, "code_maps", []))
    causes = cases.latest_case_diagnosis(extract(spark, "diagnoses", []))
    enriched = cases.benefit_enrich(pre, parties, schemes, causes)
    assert [r.sc_additional_exceptions for r in enriched.collect()] == ["", ""]


def test_duplicate_case_lists_follow_row_order(spark):
    rows = spark.createDataFrame(
        [(2, "C2", "P1", "TPD"), (1, "C1", "P1", "TPD"), (3, "C3", "P2", "TPD")],
        "row_no long, case_number string, policy string, claim_type string")
    found = cases.with_duplicate_cases(cases.possible_duplicate_claims(rows), rows).orderBy("row_no").collect()
    assert [(r.possible_duplicate, r.dup_cases) for r in found] == [(True, "C1,C2"), (True, "C1,C2"), (False, "C3")]
