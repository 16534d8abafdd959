"""Open and historical claims on rows worked out by hand (the rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from claimrecon.params import DEFAULT
from claimrecon.plans import legacy
from helpers import extract

D = dt.date

MAPS = [
    {"map": "claim_type", "code": code, "value": value, "row_no": i}
    for i, (code, value) in enumerate(
        [("IP", "DII"), ("DTH", "Death with TI"), ("TPD", "TPD"), ("TR", "Trauma"), ("OTH", "Other")]
    )
]
AMOUNTS = {
    "monthly_sum_insured": Decimal("10.00"), "annual_sum_insured": Decimal("100.00"), "death_sum_insured": Decimal("2.00"),
    "tpd_sum_insured": Decimal("3.00"), "trauma_sum_insured": Decimal("4.00"),
}


def test_each_claim_type_takes_its_own_amount(spark):
    current = ["IP", "DTH", "TPD", "TR", "OTH", "unknown", None, "ip"]
    history = ["DII", "Death with TI", "TI", "TPD", "Trauma", "IP", None]
    rows = [{"report": "current", "claim_type": t, **AMOUNTS} for t in current]
    rows += [{"report": "history", "claim_type": t, **AMOUNTS} for t in history]
    rows += [{"report": "current", "claim_type": "IP"}, {"report": "history", "claim_type": "DII"}]
    rows = [r | {"row_no": i} for i, r in enumerate(rows)]
    out = legacy.legacy_sum_insured(extract(spark, "open_claims", [*rows, rows[0]]), extract(spark, "code_maps", MAPS))
    got = [(r.claim_type, r.sum_insured) for r in out.orderBy("row_no").collect()]
    assert got == [
        ("DII", 10), ("Death with TI", 2), ("TPD", 3), ("Trauma", 4), ("Other", 0), (None, 0), (None, 0), (None, 0),
        ("DII", Decimal("8.333333")), ("Death with TI", 2), ("TI", 2), ("TPD", 0), ("Trauma", 4), ("IP", 0), (None, 0),
        ("DII", None), ("DII", None),
    ]


def test_open_claims_leave_out_placeholder_members_and_other_periods(spark):
    def row(row_no, first, last, run="08/06/2019", report="current"):
        return {"row_no": row_no, "member_number": row_no, "claim_type": "IP", "first_name": first, "last_name": last,
                "date_of_birth": "03/02/1970", "report_run_date": run, "report": report}

    rows = [
        row(1, "Ann", "O'Dea"), row(1, "Ann", "O'Dea"), row(2, "DO NOT", "Use"), row(3, "Bo", "Member"),
        row(4, None, None), row(5, "Member ", "X"), row(6, "Cy", "Y", run="09/06/2019"),
        row(7, "Cy", "Y", run="01/01/2014"), row(8, "Cy", "Y", run="31/12/2013"), row(9, "Cy", "Y", run=None),
        row(10, "Cy", "Y", report="history"),
    ]
    out = legacy.open_claims_clean(extract(spark, "open_claims", rows), extract(spark, "code_maps", MAPS), DEFAULT)
    got = {r.row_no: r for r in out.collect()}
    assert out.count() == len(got) and sorted(got) == [1, 4, 5, 7]
    assert (got[1].first_name, got[1].last_name, got[1].claim_type) == ("ann", "o'dea", "DII")
    assert (got[1].date_of_birth, got[1].report_run_date, got[1].open_flag) == (D(1970, 2, 3), D(2019, 6, 8), True)
    assert got[5].first_name == "member "


def test_history_keeps_the_first_row_of_a_claim_and_adds_only_missing_ones(spark):
    history = [
        {"report": "history", "member_number": 1, "claim_type": "DII", "first_name": "Second", "row_no": 12},
        {"report": "history", "member_number": 1, "claim_type": "DII", "first_name": "First", "row_no": 11,
         "annual_sum_insured": Decimal("24.00"), "report_run_date": "01/01/2015"},
        {"report": "history", "member_number": None, "claim_type": "DII", "first_name": "Null", "row_no": 13},
        {"report": "history", "member_number": None, "claim_type": "DII", "first_name": "Null too", "row_no": 14},
        {"report": "history", "member_number": 2, "claim_type": "IP", "first_name": "Do not use", "row_no": 15},
    ]
    current = [
        {"report": "current", "member_number": m, "claim_type": "IP", "report_run_date": "01/06/2019", "row_no": n}
        for n, m in ((1, None), (2, 2), (3, 2))
    ]
    rows = extract(spark, "open_claims", history + current)
    past = legacy.history_claims_clean(rows)
    got = {r.row_no: r for r in past.collect()}
    assert sorted(got) == [11, 13, 15]
    assert (got[11].first_name, got[11].sum_insured, got[11].report_run_date, got[11].open_flag) == ("First", 2, None, None)

    opened = legacy.open_claims_clean(rows, extract(spark, "code_maps", MAPS), DEFAULT)
    both = legacy.open_with_missing_history(opened, past).collect()
    # The null member's claim is open already; member 2 has an open DII, but no open IP.
    assert sorted((r.row_no, r.open_flag) for r in both) == [(1, True), (2, True), (3, True), (11, None), (15, None)]


def test_history_fills_only_missing_fields(spark):
    fields = "member_number long, claim_type string, name string, " + ", ".join(
        f"{c} {'int' if c == 'waiting_period' else 'string'}" for c in legacy.HISTORY_FILL_FIELDS
    )

    def row(member, name, **known):
        return (member, "DII", name, *[known.get(c) for c in legacy.HISTORY_FILL_FIELDS])

    merged = [row(1, "a", waiting_period=30), row(1, "b"), row(None, "c", indexation=""), row(3, "d")]
    history = [row(1, "old", waiting_period=90, indexation="CPI"), row(None, "old", indexation="CPI", waiting_period=14)]
    out = legacy.history_backfill(spark.createDataFrame(merged, fields), spark.createDataFrame(history, fields))
    got = sorted((r.name, r.waiting_period, r.indexation) for r in out.collect())
    assert got == [("a", 30, "CPI"), ("b", 90, "CPI"), ("c", 14, ""), ("d", None, None)]


def test_only_flagged_claims_are_open(spark):
    claims = spark.createDataFrame([(1, True), (2, False), (3, None)], "member_number long, open_flag boolean")
    out = legacy.legacy_open_closed_status(claims).collect()
    assert [(r.member_number, r.status) for r in out] == [(1, "Open"), (2, "Closed"), (3, "Closed")]
