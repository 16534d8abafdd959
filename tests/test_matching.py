"""Proposed links against a comparison of all pairs; the people are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import re

from claimrecon.plans import matching
from helpers import extract

DAY = dt.date(2015, 5, 1)


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _edited(rng: random.Random, name: str) -> str:
    for _ in range(rng.randint(0, 3)):
        at = rng.randint(0, len(name))
        name = name[:at] + rng.choice(["", "a", "é", " "]) + name[at + rng.randint(0, 1):]
    return name


def test_all_pairs_within_reach_are_found(spark):
    rng = random.Random(8)
    names = ["Ann Lee", "Jo", "", "Maria  Ødegård", "x", "Bo Bo Bo", "Christopher Wellington"]
    people = [
        {
            "row_no": i, "system": rng.choice(["legacy", "case"]), "claim_key": f"k{i}", "full_name": _edited(rng, rng.choice(names)),
            "birth_date": rng.choice([dt.date(1900, 1, 1), DAY]), "claim_type": rng.choice(["TPD", "DII"]),
            "event_date": DAY + dt.timedelta(days=rng.randint(0, 160)),
        }
        for i in range(400)
    ]
    people += [people[0] | {"row_no": 1000 + i, column: None} for i, column in enumerate(("full_name", "birth_date", "claim_type", "event_date"))]
    got = matching.with_mutual_best(matching.similar_claims(extract(spark, "claimants", people))).collect()
    found = {(r.legacy_row_no, r.case_row_no): (r.name_distance, r.event_gap_days) for r in got}
    assert len(found) == len(got)
    expected = {}
    for a in people:
        for b in people:
            if (a["system"], b["system"]) != ("legacy", "case") or None in (*a.values(), *b.values()):
                continue
            gap = abs((a["event_date"] - b["event_date"]).days)
            left, right = (re.sub(" +", " ", p["full_name"].lower()).strip(" ") for p in (a, b))
            if (a["birth_date"], a["claim_type"]) == (b["birth_date"], b["claim_type"]) and gap <= 31 and _distance(left, right) <= 2:
                expected[a["row_no"], b["row_no"]] = (_distance(left, right), gap)
    assert found == expected and len(found) > 100
    for r in got:
        rivals = [v for k, v in found.items() if (k[0] == r.legacy_row_no) != (k[1] == r.case_row_no)]
        assert r.mutual_best == all(v > (r.name_distance, r.event_gap_days) for v in rivals)


def test_linked_claims_take_no_part_and_best_matches_become_crosswalk_rows(spark):
    person = {"full_name": "Ann Lee", "birth_date": DAY, "claim_type": "TPD", "event_date": DAY}
    keys = [("legacy", "1,TPD"), ("legacy", "2,SC/IP"), ("case", "B1"), ("case", "B2"), ("case", "B3"), ("legacy", "3,TPD")]
    people = extract(spark, "claimants", [person | {"row_no": i, "system": s, "claim_key": k} for i, (s, k) in enumerate(keys)])
    crosswalk = extract(spark, "crosswalk", [
        {"row_no": 1, "key1": "1,TPD", "key2_bc": "B1", "new_bc": "B2"}, {"row_no": 2, "key1": "2,SC/IP"}, {"row_no": 3, "key1": "3,TPD", "key2_bc": "B3"},
    ])
    unlinked = matching.unlinked_claimants(people, crosswalk)
    assert {r.claim_key for r in unlinked.collect()} == {"2,SC/IP", "B1"}
    pairs = matching.with_mutual_best(matching.similar_claims(unlinked))
    assert [tuple(r)[1:] for r in matching.crosswalk_proposals(pairs).collect()] == [("2", "DII", "B1")]
