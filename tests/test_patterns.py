"""Patterns in the register against plain searches over small registers (made up for the tests)."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import math
import random
from decimal import Decimal

import pytest

from claimrecon.plans import patterns
from helpers import register_frame

D = dt.date


def surprise(found, trials, share):
    """Chernoff's bound as a sum over both outcomes."""
    if found <= trials * share:
        return 0.0
    pairs = [(found, trials * share), (trials - found, trials * (1 - share))]
    return sum(n * math.log(n / e) for n, e in pairs if n)


def test_claims_of_a_member_form_episodes(spark):
    one = Decimal(1)
    gap = dt.timedelta(patterns.EPISODE_GAP_DAYS)
    day, late = D(2018, 1, 1), D(2018, 3, 1)
    second = late + gap
    third = second + gap + dt.timedelta(1)
    register = register_frame(spark, [
        {"member_number": "7", "date_of_event": day, "last_payment_date": late, "amount_paid": one},
        {"member_number": "7", "date_of_event": day, "amount_paid": one},
        {"legacy_claim_number_cv": " 7", "date_of_event": D(2018, 2, 1), "last_payment_date": D(2018, 2, 3)},
        {"member_number": "7", "date_of_event": second, "last_payment_date": D(2017, 1, 1), "amount_paid": one},
        {"member_number": "7", "date_of_event": third}, {"member_number": "8", "date_of_event": day},
        {"member_number": "7"}, {"date_of_event": day}, {"member_number": " ", "date_of_event": day},
    ])
    found = sorted(tuple(r) for r in patterns.benefit_episodes(register).collect())
    assert found == [
        ("7", 1, day, second, 4, 3 * one, None), ("7", 2, third, third, 1, Decimal(0), patterns.EPISODE_GAP_DAYS + 1),
        ("8", 1, day, day, 1, Decimal(0), None),
    ]


def test_surges_stand_out_from_all_claims(spark):
    rng = random.Random(3)
    events = [(rng.choice("abcdef"), rng.randrange(24180, 24228)) for _ in range(900)]
    events += [("a", 24200)] * 40 + [("a", 24202)] * 45
    # A busy month for every cause is no surge.
    events += [(c, 24215) for c in "abcdef" for _ in range(60)]
    rows = [{"bcid": f"B{i}", "claim_cause": c, "date_of_event": D(m // 12, m % 12 + 1, 9)} for i, (c, m) in enumerate(events)]
    # Many benefits of one person are one claim.
    events.append(("b", 24190))
    rows += [{"bcid": f"C{i}", "member_number": "7", "claim_cause": "b", "date_of_event": D(2015, 11, 1 + i % 9)} for i in range(99)]
    register = register_frame(spark, rows + [{"claim_cause": "a"}, {"claim_cause": "", "date_of_event": D(2015, 1, 1)}])
    by_cause = {c: collections.Counter(m for x, m in events if x == c) for c in "abcdef"}
    every = collections.Counter(m for _, m in events)
    scored = []
    for cause, months in by_cause.items():
        for a in months:
            for b in months:
                if a <= b < a + patterns.SURGE_MONTHS:
                    n, share = (sum(c[m] for m in range(a, b + 1)) for c in (months, every))
                    total = months.total()
                    scored.append((surprise(n, total, share / len(events)), -a, -b, cause, n, total * share / len(events)))
    expected = {
        (s[3], -s[1], -s[2]): (s[4], pytest.approx(s[5])) for s in scored
        if len(scored) * math.exp(-s[0]) <= patterns.CHANCE
        and s == max(t for t in scored if t[3] == s[3] and abs(t[1] - s[1]) < patterns.SURGE_MONTHS)
    }
    found = {
        (r.cause, r.first_month.year * 12 + r.first_month.month - 1, r.last_month.year * 12 + r.last_month.month - 1):
        (r.claims, r.expected_claims) for r in patterns.claim_surges(register).collect()
    }
    assert found == expected
    assert ("a", 24200, 24202) in found and len(found) == 1


def test_empty_register(spark):
    register = register_frame(spark, [])
    for find in (patterns.exception_patterns, patterns.benefit_episodes, patterns.claim_surges):
        assert find(register).count() == 0
