"""Decision times, payment outliers and regulator returns, worked out from small tables; printed case reports."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import random
from collections import defaultdict
from decimal import Decimal

from claimrecon.params import DEFAULT
from claimrecon.plans import jobs, paid, reports
from claimrecon.sources import printed, sinks
from claimrecon.sources.tables import Extracts
from helpers import extract, register_frame, rows_of_spark

D = dt.date


def test_decision_times_count_open_claims_as_waiting(spark):
    start = D(2019, 1, 1)
    rows = [
        {"claim_type": "TPD", "date_notified": start, "decision_date": D(2019, 1, 11)},
        {"claim_type": "TPD", "date_notified": start, "decision_date": D(2019, 1, 11), "closed_date": D(2019, 1, 2)},
        {"claim_type": "TPD", "date_notified": start, "closed_date": D(2019, 1, 6)},
        {"claim_type": "TPD", "date_notified": start},
        {"claim_type": "TPD", "date_notified": start, "decision_date": D(2019, 1, 31)},
        {"claim_type": "TPD", "date_notified": D(2019, 11, 1), "decision_date": D(2019, 11, 20), "closed_date": D(2019, 12, 1)},
        {"claim_type": "TPD", "date_notified": D(2019, 11, 14)},
        {"claim_type": "TPD", "decision_date": D(2019, 1, 11)},
        {"date_notified": start, "decision_date": start},
    ]
    got = reports.decision_time_curve(register_frame(spark, rows), D(2019, 11, 13)).collect()
    # Waits of TPD: decided after 10, 10 and 30 days; watched for 5, 12 and 316 days.
    assert {(r.claim_type, r.days, r.waiting, r.decided, round(r.undecided_share, 9)) for r in got} == {
        ("TPD", 10, 5, 2, 0.6), ("TPD", 30, 2, 1, 0.3), (None, 0, 1, 1, 0.0),
    }


def test_outliers_lie_beyond_exact_quartiles(spark):
    rng = random.Random(3)
    lines, groups = [], defaultdict(dict)
    for i in range(900):
        benefit = rng.randint(0, 9)
        amount = Decimal(rng.choice([-1, 1, 1]) * int(rng.lognormvariate(9, 1.5))) / 100
        for part in (amount - 1, Decimal(1), None):
            lines.append((f"b{benefit}", f"p{i}", part))
        groups[None if benefit > 7 else f"s{benefit % 3}", f"t{benefit % 2}"][f"p{i}", f"b{benefit}"] = amount
    lines.append(("b1", "empty", None))
    lines.append(("elsewhere", "p1", Decimal(10**6)))
    paid_lines = spark.createDataFrame(lines, "benefit_claimed_id string, payment_name string, amount decimal(18,2)")
    benefits = spark.createDataFrame([(f"b{b}", f"c{b}", f"t{b % 2}") for b in range(10)], "benefit_claimed_id string, case_number string, claim_type string")
    parties = extract(spark, "case_parties", [
        *({"row_no": b, "case_number": f"c{b}", "scheme": f"s{b % 3}"} for b in range(8)),
        *({"row_no": 50 + b, "case_number": f"c{b}", "scheme": "later"} for b in range(8)), {"row_no": 9, "case_number": "c9"},
    ])
    expected = set()
    for (scheme, claim_type), payments in groups.items():
        amounts = sorted(payments.values())
        low, high = (next(a for n, a in enumerate(amounts, 1) if 4 * n >= k * len(amounts)) for k in (1, 3))
        reach = Decimal("1.5") * (high - low)
        expected |= {(*key, scheme, claim_type, a, low, high) for key, a in payments.items() if a < low - reach or a > high + reach}
    got = {tuple(r) for r in paid.payment_outliers(paid_lines, benefits, parties).collect()}
    assert got == expected and len(got) > 10


def test_regulator_returns_are_checked_against_the_register(spark):
    day, other = D(2018, 1, 1), D(2018, 2, 2)
    feeds = extract(spark, "feed_claims", [
        {"row_no": 1, "feed": "return", "member_number": " 007 ", "claim_type": "Death-Any", "event_date": day, "amount_paid": Decimal(5)},
        {"row_no": 1, "feed": "return", "member_number": " 007 ", "claim_type": "Death-Any", "event_date": day, "amount_paid": Decimal(5)},
        {"row_no": 2, "feed": "submission", "member_number": "8", "claim_type": "TPD", "event_date": other},
        {"row_no": 3, "feed": "submission", "member_number": "N/A", "claim_type": "TPD"},
        {"row_no": 4, "feed": "submission", "member_number": "9", "claim_type": None},
        {"row_no": 5, "feed": "submission", "member_number": "10", "claim_type": "TPD", "amount_paid": Decimal(1)},
        {"row_no": 6, "feed": "database", "member_number": "8", "claim_type": "TPD"},
    ])
    register = register_frame(spark, [
        {"member_number": "7", "claim_type": "Death with TI", "date_of_event": day, "amount_paid": Decimal(5), "bcid": "B1"},
        {"legacy_claim_number_cv": "8 ", "claim_type": "TPD", "date_of_event": day, "bcid": "B2"},
        {"member_number": "8", "claim_type": "TPD", "date_of_event": other},
        {"member_number": "10", "claim_type": "TPD"}, {"claim_type": "TPD", "bcid": "B3"}, {"member_number": "9"},
    ])
    got = sorted((r.row_no, r.finding, r.bcid or "") for r in reports.regulator_return_check(feeds, register).collect())
    assert got == [
        (1, "Equal", "B1"), (2, "Different", "B2"), (2, "Equal", ""), (3, "Missing", ""), (4, "Missing", ""), (5, "Different", ""),
    ]


CASE_REPORT_TABLES = {"benefits": "benefits", "payments": "payments", "contributions": "payment_lines", "diagnoses": "diagnoses"}


def _printed(rows, columns, trailers):
    """Lines of a report with its columns in another order."""
    columns = columns[3:] + columns[:3]
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n")
    writer.writerow([c.replace("_", " ").upper() for c in columns])
    writer.writerows([[r[c] for c in columns] for r in rows])
    return out.getvalue().splitlines() + trailers


def test_case_job_runs_from_printed_reports(spark, sf_tiny, scratch_dir):
    ext = Extracts(spark, sf_tiny)
    trailers = ["", "Total", "x", "Generated By: job as at 14/11/2019 6:02 AM", "end"]
    lines, tables = [], {}
    for report, table in CASE_REPORT_TABLES.items():
        rows = ext[table] if table != "benefits" else ext[table].where("case_number is not null")
        tables[table] = rows.dropDuplicates(["row_no"])
        columns = [c for c in rows.columns if c != "row_no"]
        printed_rows = tables[table].orderBy("row_no").collect()
        lines += [(report, n, t) for n, t in enumerate(_printed(printed_rows, columns, [] if report == "diagnoses" else trailers), 1)]
    parties = ext["case_parties"].orderBy("row_no").collect()
    sides = {"claimants": ["case_number", "first_name", "middle_name", "last_name", "birth_date", "gender"],
             "policies": ["case_number", "policy", "scheme", "legacy_member", "date_joined_fund"]}
    for report, columns in sides.items():
        lines += [(report, n, t) for n, t in enumerate(_printed(parties, columns, trailers), 1)]
    frame = spark.createDataFrame([(i, r, f"{r}.csv", n, t) for i, (r, n, t) in enumerate(lines)],
                                  "row_no long, report string, file string, line_no long, text string")
    got = jobs.run_case_reports_job(ext, frame.repartition(5), DEFAULT, os.path.join(scratch_dir, "reports"))

    def trimmed(df):
        """As the reports hold them: without outer spaces, empty texts and NA."""
        from pyspark.sql import functions as F

        text = {c: F.trim(c) for c, t in df.dtypes if t == "string"}
        df = df.withColumns(text)
        return df.withColumns({c: F.when(~F.col(c).isin("", "NA"), F.col(c)) for c in text})

    trailer = extract(spark, "benefits", [{"row_no": -1, "benefit_claimed_id": trailers[3]}])
    whole = trimmed(ext["case_parties"])
    pairs = printed.case_parties(
        whole.select([c if c in [*sides["claimants"], "row_no"] else spark_null(c) for c in whole.columns]),
        whole.select([c if c in [*sides["policies"], "row_no"] else spark_null(c) for c in whole.columns]),
    )
    direct = Extracts(spark, sf_tiny, {name: trimmed(df) for name, df in tables.items()} | {"case_parties": pairs})
    direct = direct.replace("benefits", direct["benefits"].unionByName(trailer))
    expected = jobs.run_case_job(direct, DEFAULT, os.path.join(scratch_dir, "direct"))
    assert rows_of_spark(got) == rows_of_spark(expected) and got.count() > 10
    assert all(sinks.is_complete(spark, os.path.join(scratch_dir, "reports", "extracts", r)) for r in printed.CASE_LAYOUTS)


def spark_null(column):
    from pyspark.sql import functions as F

    return F.lit(None).cast("string").alias(column)
