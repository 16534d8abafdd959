"""Paid periods, payment development and benefit movements on hand-worked rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from claimrecon.plans import paid, reports
from helpers import register_frame

D = dt.date
LINES = "benefit_claimed_id string, payment_name string, amount decimal(18,2), start_date date, through_date date, processed date"
SHEETS = "row_no long, sheet string, benefit_claimed_id string, gross decimal(18,2), start_date date, end_date date"


def day(n):
    return D(2019, 7, n)


def test_days_paid_twice_and_left_out(spark):
    one = Decimal(1)
    lines = spark.createDataFrame(
        [("B1", "P1", one, day(1), day(6), day(9)), ("B1", "P1", one, day(3), day(8), day(9)),
         ("B1", "P2", one, day(7), day(9), day(9)), ("B1", "P3", -one, day(1), day(30), day(9)),
         ("B1", "P4", one, None, day(30), day(9)), ("B2", "P1", one, day(1), day(1), day(9)),
         ("B9", "P1", one, day(1), day(3), day(9))], LINES)
    manual = spark.createDataFrame([(1, "s", "B1", one, day(11), day(13)), (2, "s", "B1", one, day(11), day(12)),
                                    (3, "s", " B1", one, day(1), day(31)), (4, "s", "B3", one, day(1), day(3))], SHEETS)
    benefits = spark.createDataFrame([("B1",), ("B2",), ("B3",)], "benefit_claimed_id string")
    found = {r[0]: tuple(r)[1:] for r in paid.double_paid_periods(lines, manual, benefits).collect()}
    # B1: 1-8 by P1, 7-9 by P2, a gap of two days, 11-13 and 11-12 by the sheet.
    assert found == {"B1": (4, 10, 2, 2), "B3": (1, 2, 0, 0)}


def test_development_adds_up_by_years_since_the_event(spark):
    lines = spark.createDataFrame(
        [("B1", "P", Decimal(5), None, None, D(2019, 7, 1)), ("B1", "P", None, None, None, D(2019, 7, 1)),
         ("B9", "P", Decimal(7), None, None, D(2019, 7, 1))], LINES)
    manual = spark.createDataFrame([(1, "s", "B1", Decimal(2), None, None)], SHEETS)
    benefits = spark.createDataFrame([("B1", "Death", D(2018, 1, 1))], "benefit_claimed_id string, claim_type string, date_of_event date")
    key = "member_number long, claim_type string, "
    payments = spark.createDataFrame(
        [(1, "Death with TI", Decimal(3), D(2017, 1, 1)), (None, "TPD", Decimal(1), D(2017, 1, 1))],
        key + "gross_amount decimal(18,2), processed date")
    claims = spark.createDataFrame(
        [(1, "Death with TI", D(2018, 5, 5)), (1, "Death with TI", None), (None, "TPD", D(2017, 1, 1))], key + "date_incurred date")
    found = {tuple(r) for r in paid.paid_development(lines, manual, benefits, payments, claims).collect()}
    assert found == {
        ("Death with TI", 2018, -1, Decimal(3), Decimal(3)), ("Death with TI", 2018, 1, Decimal(5), Decimal(8)),
        ("Death with TI", 2018, None, Decimal(2), None), ("TPD", None, None, Decimal(1), None),
    }


def test_movements_between_two_dates(spark):
    schema = "benefit_claimed_id string, outcome string, amount_paid_total decimal(18,2)"
    before = spark.createDataFrame([("A", "Admit", Decimal(1)), ("B", None, None), ("C", "Admit", None), ("D", "Admit", Decimal(1))], schema)
    after = spark.createDataFrame([("A", "Admit", Decimal(2)), ("A", "Admit", Decimal(1)), ("B", None, None), ("D", "Admit", Decimal(1)), ("E", None, None)], schema)
    found = {r[0]: tuple(r)[1:] for r in paid.benefit_movements(before, after).collect()}
    assert {k: v[0] for k, v in found.items()} == {"A": "Changed", "B": "Unchanged", "C": "Gone", "D": "Unchanged", "E": "New"}
    assert found["A"] == ("Changed", "Admit", "Admit", Decimal(1), Decimal(2))


def test_double_entries_pair_on_member_and_type(spark):
    register = register_frame(spark, [
        {"member_number": "7", "claim_type": "TPD", "date_of_event": D(2019, 1, 1), "amount_paid": Decimal(1)},
        {"member_number": "7", "claim_type": "TPD", "bcid": "B0"},
        {"bcid": "B1", "legacy_claim_number_cv": "7", "claim_type": "TPD", "date_of_event": D(2019, 1, 4)},
        {"bcid": "B2", "legacy_claim_number_cv": "7", "claim_type": "DII"}, {"bcid": "B3", "claim_type": "TPD"},
    ])
    found = [tuple(r) for r in reports.register_double_entries(register).collect()]
    assert found == [("7", "TPD", "B1", D(2019, 1, 1), D(2019, 1, 4), 3, Decimal(1), None)]


def test_member_particulars_as_of_the_event(spark):
    register = register_frame(spark, [
        {"bcid": "B1", "member_number": " 7 ", "date_of_event": D(2019, 1, 1)}, {"bcid": "B2", "legacy_claim_number_cv": "7"},
        {"bcid": "B3", "legacy_claim_number_cv": "7", "date_of_event": D(2017, 1, 1)},
        {"bcid": "B4", "member_number": "7x", "date_of_event": D(2019, 1, 1)}, {"bcid": "B4", "member_number": "7x", "date_of_event": D(2019, 1, 1)},
    ])
    particulars = spark.createDataFrame(
        [(7, D(2018, 1, 1), "NSW", "A", Decimal(1), 1), (7, D(2018, 6, 1), "VIC", "A", Decimal(2), 2), (7, D(2018, 6, 1), "QLD", None, None, 3),
         (7, D(2019, 1, 2), "WA", "B", Decimal(3), 4), (7, None, "SA", "C", Decimal(4), 5)],
        "member_number long, effective_date date, state_of_residence string, member_category string, annual_salary decimal(18,2), row_no long")
    rows = reports.with_member_particulars(register, particulars).collect()
    assert len(rows) == 5
    found = {r.bcid: (r.state_of_residence, r.member_category, r.salary_at_date_of_claim) for r in rows}
    assert found == {"B1": ("QLD", None, None), "B2": (None,) * 3, "B3": (None,) * 3, "B4": (None,) * 3}
