"""Register reports checked against brute-force Python over the collected register."""

from __future__ import annotations

import calendar
import collections
import datetime as dt
from decimal import Decimal

import pytest

from claimrecon import queries as q
from claimrecon.plans import reports


@pytest.fixture(scope="module")
def register(spark, sf_small):
    return q.claim_register_build(spark, sf_small)


@pytest.fixture(scope="module")
def register_rows(register):
    return register.collect()


def test_scheme_summary_matches_python(register, register_rows):
    expected = collections.defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for r in register_rows:
        e = expected[(r.scheme_number, r.outcome)]
        e[0] += 1
        e[1] += r.benefit_amount or 0
        e[2] += r.amount_paid or 0
    got = {(r.scheme_number, r.outcome): [r.claims, r.benefit_total, r.paid_total]
           for r in reports.scheme_claim_summary(register).collect()}
    assert got == {k: v for k, v in expected.items()}


def test_recent_or_undecided_matches_python(register, register_rows):
    since = dt.date(2014, 11, 13)
    expected = sorted(r.bcid or "" for r in register_rows
                      if (r.decision_date is not None and r.decision_date >= since)
                      or r.outcome in ("Under Assessment", "Needs Investigation"))
    got = sorted(r.bcid or "" for r in reports.recent_or_undecided_claims(register, dt.date(2019, 11, 13)).collect())
    assert got == expected


def test_scheme_scope_matches_python(register, register_rows):
    expected = sum(r.scheme_number in ("S-10000", "S-10001") for r in register_rows)
    assert reports.scheme_scoped_register(register, ("S-10000", "S-10001")).count() == expected


def _add_months(d, n):
    y, m = divmod(d.month - 1 + n, 12)
    y += d.year
    last = calendar.monthrange(y, m + 1)[1]
    return dt.date(y, m + 1, min(d.day, last))


def _months(start, end):
    m = (end.year - start.year) * 12 + end.month - start.month
    if _add_months(start, m) > end:
        m -= 1
    base = _add_months(start, m)
    step = (_add_months(start, m + 1) - base).days
    return m + (end - base).days / step


def test_period_end_on_a_leap_day(spark):
    import datetime as dt

    from claimrecon.plans import reports

    register = spark.createDataFrame(
        [(dt.date(2015, 2, 28), "Admit"), (dt.date(2015, 2, 27), "Admit")], "decision_date date, outcome string")
    assert reports.recent_or_undecided_claims(register, dt.date(2020, 2, 29)).count() == 1
