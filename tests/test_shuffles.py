"""How often whole rows are shuffled: once per key they are joined by, not once per fact."""

from __future__ import annotations

import re
from dataclasses import replace
from decimal import Decimal

from claimrecon.operators.relational import once_per_row, pick_per_key
from claimrecon.params import DEFAULT
from claimrecon.plans import cases
from claimrecon.sources.tables import Extracts
from helpers import extract, rows_of_spark


def shuffles(df, column):
    """Exchanges of the plan whose rows have ``column``."""
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*?)\]\n", plan)
    return sum(bool(re.search(rf"\b{column}#", i)) for i in inputs)


def test_facts_about_a_benefit_need_one_shuffle_of_its_row(spark, sf_tiny):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        job = cases.CaseJob(Extracts(spark, sf_tiny), DEFAULT)
        assert shuffles(job.sc_rolled, "benefit_period") == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_picked_rows_stay_dealt_by_their_key(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.createDataFrame([("a", "x", 1), ("a", "y", 2), (None, "z", 3)], "key string, text string, row_no long")
        first = pick_per_key(rows, ["key"])
        assert shuffles(first.join(rows.groupBy("key").count(), "key"), "text") == 0
        assert sorted(map(tuple, first.collect()), key=str) == [("a", "x", 1), (None, "z", 3)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_rows_that_seldom_repeat_are_not_sorted_before_their_shuffle(spark):
    rows = spark.createDataFrame([("a", "y", 1), ("a", "x", 1), ("b", "z", 2)], "key string, text string, row_no long")
    for picked in (once_per_row(rows), pick_per_key(rows, ["key"], few_repeat=True)):
        plan = picked._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and "Sort" not in plan.split("Exchange")[1]
        assert sorted(map(tuple, picked.collect())) == [("a", "x", 1), ("b", "z", 2)]


def case_extracts(spark):
    """Benefits with payments before, on and after the earlier report date (made up for the test)."""
    benefit = {"business_type": "Group", "case_type": "Claim", "case_status": "Open", "benefit_name": "Life Cover",
               "benefit_claimed_status": "Approved", "date_of_notification": "01/02/2019"}
    line = {"payment_name": "P", "amount": Decimal(10)}
    tables = {
        "benefits": [benefit | {"benefit_claimed_id": f"B{i}", "case_number": f"C{i // 2}", "initial_decision": "15/10/2019" if i == 3 else None, "row_no": i}
                     for i in (1, 2, 3, 3, 4)],
        "payments": [{"payment_name": "P", "status": "Approved", "created_date": "01/07/2019", "row_no": 1}],
        "payment_lines": [line | {"benefit_claimed_id": b, "processed_date": d, "row_no": i} for i, (b, d) in enumerate(
            [("B1", "30/09/2019"), ("B1", "01/10/2019"), ("B2", "01/10/2019"), ("B3", None), ("B4", "01/07/2019"), ("B4", "01/07/2018")])],
        "payment_extracts": [{"source": "legacy", "row_no": 1}],
    }
    names = ("case_parties", "diagnoses", "code_maps")
    return Extracts(spark, "", {n: extract(spark, n, rows) for n, rows in (tables | {n: [] for n in names}).items()})


def test_two_report_dates_share_their_payments(spark):
    end = DEFAULT.compared_end
    ext = case_extracts(spark)
    now = cases.CaseJob(ext, DEFAULT)
    before = now.with_earlier_end(end)
    for shared, params in ((now, DEFAULT), (before, replace(DEFAULT, case_end=end))):
        assert shuffles(shared.paid, "benefit_claimed_id") == 0
        alone = cases.CaseJob(ext, params)
        assert rows_of_spark(shared.paid.select(*alone.paid.columns)) == rows_of_spark(alone.paid)
        assert rows_of_spark(shared.register_benefits()) == rows_of_spark(alone.register_benefits())
    paid = {r.benefit_claimed_id: (r.amount_paid, r.last_processed_date) for r in before.paid.collect()}
    assert paid["B1"] == (Decimal(10), end) and paid["B2"] == (Decimal(0), None)


def test_benefits_for_the_register_are_saved_once(spark, monkeypatch):
    saved = []
    monkeypatch.setattr(cases, "stage_table", lambda df: saved.append(df) or df)
    assert cases.CaseJob(case_extracts(spark), DEFAULT).register_benefits().count() == 4
    assert len(saved) == 1  # the benefits with their payments
