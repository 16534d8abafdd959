"""Printed reports as records and typed extracts (report lines made up for the tests)."""

from __future__ import annotations

from decimal import Decimal

from claimrecon.functions.dates import run_date_in_text
from claimrecon.plans import jobs
from claimrecon.sources.tables import read_extract


def test_reports_become_extracts(spark, scratch_dir):
    closed = ["a", "b", "c", "d", "Customer Name, Insured Amount,Member Number",
              '" O""NEIL, Ann ",12.50,7', ',"NA",8', "x,,9"]
    turned = ["a", "b", "c", "d", "Member Number,Customer Name", '"10","Zoé ""Z"""']
    benefits = ["BCID,Case Number", "B1,C1", *["Total"] * 4, "Generated By: job as at 14/11/2019 6:02 AM"]
    files = {("closed", "f1"): closed, ("closed", "f2"): turned, ("benefits", "f3"): benefits}
    rows = [(r, f, n, t) for (r, f), lines in files.items() for n, t in enumerate(lines, 1)]
    table = [(i, *r) for i, r in enumerate(rows)]
    lines = spark.createDataFrame([*table, table[5]], "row_no long, report string, file string, line_no long, text string")
    records = jobs.load_reports(spark, lines.repartition(4), scratch_dir)
    values = {(r.file, r.record_no): {p.column_name: p.value for p in r.fields} for r in records.where("trailer is null").collect()}
    assert values == {
        ("f1", 1): {"CustomerName": 'O"NEIL, Ann', "InsuredAmount": "12.50", "MemberNumber": "7"},
        ("f1", 2): {"MemberNumber": "8"}, ("f1", 3): {"CustomerName": "x", "MemberNumber": "9"},
        ("f2", 1): {"MemberNumber": "10", "CustomerName": 'Zoé "Z"'}, ("f3", 1): {"BCID": "B1", "CaseNumber": "C1"},
    }
    claims = read_extract(spark, scratch_dir, "closed_claims").orderBy("row_no").collect()
    assert [(r.member_number, r.insured_amount) for r in claims] == [(7, Decimal("12.50")), (8, None), (9, None), (10, None)]
    cases = read_extract(spark, scratch_dir, "benefits")
    assert cases.where("case_number is not null").select("benefit_claimed_id").collect() == [("B1",)]
    dates = cases.where("case_number is null").select(run_date_in_text("benefit_claimed_id").alias("d")).where("d is not null").collect()
    assert [str(r.d) for r in dates] == ["2019-11-14"]
