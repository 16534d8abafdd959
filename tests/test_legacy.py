"""Legacy job rules on hand-built rows (the rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from claimrecon.operators.relational import once_per_row
from claimrecon.params import DEFAULT
from claimrecon.plans import legacy
from helpers import extract

D = dt.date

MAPS = [
    {"map": "claim_type", "code": "IP", "value": "DII", "row_no": 1},
    {"map": "claim_type", "code": "DTH", "value": "Death with TI", "row_no": 2},
    {"map": "outcome", "code": "DII", "decision": "Admitted", "closure_reason": None, "value": "Admitted", "row_no": 3},
    {"map": "outcome", "code": "DII", "decision": "Declined", "closure_reason": None, "value": "Exclude", "row_no": 4},
]


def test_repeated_closed_keys_are_all_removed(spark):
    maps = extract(spark, "code_maps", MAPS)
    rows = [
        {"member_number": 1, "claim_type": "IP", "policy_number": "S", "finalised_date": "01/01/2019", "row_no": 1},
        {"member_number": 1, "claim_type": "IP", "policy_number": "S", "finalised_date": "02/01/2019", "row_no": 2},
        {"member_number": 2, "claim_type": "IP", "policy_number": "S", "finalised_date": "01/01/2019", "row_no": 3,
         "insured_amount": Decimal("1200.00")},
        {"member_number": 2, "claim_type": "IP", "policy_number": "S", "finalised_date": "07/06/2019", "row_no": 4},
    ]
    out = legacy.closed_claims_clean(extract(spark, "closed_claims", rows), maps, DEFAULT.legacy_end).collect()
    assert [(r.member_number, r.claim_type, r.insured_amount) for r in out] == [(2, "DII", Decimal("100.000000"))]


def test_payment_totals_are_strict_and_keep_the_first_processed_date(spark):
    maps = extract(spark, "code_maps", MAPS)
    rows = [
        {"source": "legacy", "member_number": 7, "payment_type": "IP", "processed_date": "05/03/2019",
         "start": "01/02/2019", "end": "28/02/2019", "gross_amount": Decimal("100.00"), "row_no": 1},
        {"source": "legacy", "member_number": 7, "payment_type": "IP", "processed_date": "01/03/2019",
         "start": "01/01/2019", "end": "31/01/2019", "gross_amount": None, "row_no": 2},
        # delivered twice: counts once
        {"source": "legacy", "member_number": 8, "payment_type": "IP", "processed_date": "01/03/2019",
         "gross_amount": Decimal("5.00"), "row_no": 3},
        {"source": "legacy", "member_number": 8, "payment_type": "IP", "processed_date": "01/03/2019",
         "gross_amount": Decimal("5.00"), "row_no": 3},
    ]
    out = {r.member_number: r for r in legacy.legacy_payment_totals(
        extract(spark, "payment_extracts", rows), maps, DEFAULT.legacy_end).collect()}
    assert out[7].amount_paid is None
    assert out[7].processed_date == D(2019, 3, 5)
    assert out[7].multiple_payments is True
    assert out[7].first_payment_date == D(2019, 1, 1)
    assert out[8].amount_paid == Decimal("5.00") and out[8].multiple_payments is False
    assert out[8].last_payment_date is None


def test_name_prints_missing_last_name_as_na(spark):
    opened = spark.createDataFrame(
        [(1, "DII", "ann", None, "Open name")], "member_number bigint, claim_type string, first_name string, "
        "last_name string, gender string")
    opened = opened.selectExpr("*", *[f"cast(null as {t}) as {c}" for c, t in (
        ("scheme_number", "string"), ("scheme_name", "string"), ("date_of_birth", "date"), ("date_incurred", "date"),
        ("date_notified", "date"), ("sum_insured", "decimal(22,6)"), ("source_of_claim", "string"),
        ("open_flag", "boolean"), ("report_run_date", "date"), ("date_joined_fund", "date"),
        ("occupation_class", "string"), ("hazardous_occupation", "string"), ("waiting_period", "int"),
        ("gsc_benefit_period", "string"), ("end_of_benefit_period", "date"), ("expected_closure_date", "date"),
        ("indexation", "string"), ("possibly_reopened", "string"))])
    maps = extract(spark, "code_maps", MAPS)
    closed = legacy.closed_claims_clean(extract(spark, "closed_claims", []), maps, DEFAULT.legacy_end)
    paid = legacy.legacy_payment_totals(extract(spark, "payment_extracts", []), maps, DEFAULT.legacy_end)
    merged = legacy.open_closed_merge(opened, closed, paid).collect()
    assert merged[0].name == "ann, NA"


def test_outcome_map_keeps_exclude_and_drops_unmapped(spark):
    maps = extract(spark, "code_maps", MAPS)
    claims = spark.createDataFrame(
        [(1, "DII", "Declined", ""), (2, "DII", "Withdrawn", None), (3, "DII", "Admitted", None),
         (4, "DII", "Admitted", "Set up in error")],
        "member_number bigint, claim_type string, decision string, reason_for_closure string")
    out = {r.member_number: r.outcome for r in legacy.legacy_outcome_classify(claims, maps).collect()}
    assert out == {1: "Exclude", 3: "Admitted"}


def test_feed_override_precedence(spark):
    claims = spark.createDataFrame(
        [(5, "DII", D(2018, 1, 1), Decimal("10.000000"), "Admitted", Decimal("50.00"))],
        "member_number bigint, claim_type string, date_incurred date, sum_insured decimal(22,6), outcome string, "
        "amount_paid decimal(18,2)").selectExpr("*", "cast(null as date) as date_notified",
                                                "cast(null as date) as decision_date")
    feeds = extract(spark, "feed_claims", [
        {"member_number": " 0005 ", "feed": "database", "claim_type": "DII", "event_date": D(2018, 2, 1),
         "status": "DECLINE - non disclosure", "sum_insured": Decimal("20.00"), "row_no": 1},
        {"member_number": "5", "feed": "submission", "claim_type": "DII", "status": "Undetermined",
         "amount_paid": Decimal("70.00"), "row_no": 2},
        {"member_number": "5", "feed": "return", "claim_type": "DII-Own", "status": "admitted (excluding ex gratia)",
         "amount_paid": Decimal("60.00"), "sum_insured": Decimal("99.00"), "row_no": 3},
        {"member_number": "N/A", "feed": "return", "claim_type": "DII", "status": "Fraud", "row_no": 4},
    ])
    out = claims
    for feed in ("database", "submission", "return"):
        out = legacy.apply_feed_override(out, feeds, feed)
    r = out.collect()
    assert len(r) == 1
    r = r[0]
    assert r.date_incurred == D(2018, 2, 1)
    assert r.sum_insured == Decimal("20.000000")
    assert r.outcome == "Admit"
    assert r.amount_paid == Decimal("70.00")


def test_once_per_row_is_deterministic(spark):
    rows = spark.createDataFrame([(1, "b"), (1, "a"), (2, "c")], "row_no bigint, v string")
    got = sorted(tuple(r) for r in once_per_row(rows.repartition(3)).collect())
    assert got == [(1, "a"), (2, "c")]


def test_capitalised_return_status_falls_to_the_decline_words(spark):
    feeds = extract(spark, "feed_claims", [
        {"member_number": "1", "feed": "return", "claim_type": "DII", "status": "Admitted (excluding ex gratia)",
         "row_no": 1},
        {"member_number": "1", "feed": "return", "claim_type": "DII", "status": "admitted (excluding ex gratia)",
         "row_no": 2},
    ])
    got = {r.row_no: r.outcome for r in legacy.feed_status_normalize(feeds).collect()}
    assert got == {1: "Decline", 2: "Admit"}


def test_union_by_position_takes_the_first_frames_names(spark):
    from claimrecon.operators.relational import union_by_position

    first = spark.createDataFrame([("a", 1)], "name string, n int")
    second = spark.createDataFrame([("b", 2)], "label string, count int")
    out = union_by_position(first, second)
    assert out.columns == ["name", "n"]
    assert sorted(tuple(r) for r in out.collect()) == [("a", 1), ("b", 2)]
