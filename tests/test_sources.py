"""Report CSV and workbook ingest, and the typed sinks, on files the tests write (made-up content)."""

from __future__ import annotations

import datetime as dt
import os
import zipfile
from pathlib import Path

from pyspark.sql import functions as F

from claimrecon.functions.dates import run_date_in_text
from claimrecon.sources import sinks
from claimrecon.sources.delimited import read_report_csv
from claimrecon.sources.workbooks import read_workbooks, sheet_table


def write_report(path, n_rows, banner=3):
    lines = [f"Banner line {i}" for i in range(banner)]
    lines.append("id,name,amount")
    for i in range(n_rows):
        lines.append(f'{i}," Name, {i} ",{"NA" if i % 7 == 0 else i * 10}')
        if i == 2:
            lines.append("")
    lines += ["", "Total Records: x", "Confidential", "Generated By: report as at 14/11/2019 6:02 AM", "Copyright",
              "End"]
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")


def test_report_csv_drops_banner_and_trailer_across_splits(spark, scratch_dir):
    write_report(os.path.join(scratch_dir, "a.csv"), 40)
    write_report(os.path.join(scratch_dir, "b.csv"), 3)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        report = read_report_csv(spark, scratch_dir, ["id", "name", "amount"], skip_lines=3, trailer_records=5)
        body = report.body.collect()
        trailer = report.trailer.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    ids = sorted(int(r.id) for r in body)
    assert ids == sorted(list(range(40)) + list(range(3)))
    row = next(r for r in body if r.id == "5" and r.source_file.endswith("a.csv"))
    assert row.name == "Name, 5" and row.amount == "50"
    assert next(r for r in body if r.id == "7").amount is None
    assert len(trailer) == 10
    assert sum("as at 14/11/2019" in r.text for r in trailer) == 2
    run_date = report.trailer.agg(F.max(run_date_in_text("text"))).collect()[0][0]
    assert run_date == dt.date(2019, 11, 14)


def _xlsx(path, sheets):
    """A minimal workbook: sheets is {name: [[cell, ...], ...]} with str/float/bool cells."""
    strings, index = [], {}

    def sid(s):
        if s not in index:
            index[s] = len(strings)
            strings.append(s)
        return index[s]

    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    parts = {}
    for n, (name, rows) in enumerate(sheets.items(), start=1):
        xml_rows = []
        for r, row in enumerate(rows, start=1):
            cells = []
            for c, v in enumerate(row):
                ref = f"{chr(65 + c)}{r}"
                if v is None:
                    continue
                if isinstance(v, bool):
                    cells.append(f'<c r="{ref}" t="b"><v>{int(v)}</v></c>')
                elif isinstance(v, (int, float)):
                    cells.append(f'<c r="{ref}"><v>{v}</v></c>')
                else:
                    cells.append(f'<c r="{ref}" t="s"><v>{sid(v)}</v></c>')
            xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
        parts[f"xl/worksheets/sheet{n}.xml"] = f'<worksheet {ns}><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    sheet_tags = "".join(f'<sheet name="{name}" sheetId="{n}" r:id="rId{n}"/>'
                         for n, name in enumerate(sheets, start=1))
    parts["xl/workbook.xml"] = f"<workbook {ns} {rel_ns}><sheets>{sheet_tags}</sheets></workbook>"
    rels = "".join(f'<Relationship Id="rId{n}" Target="worksheets/sheet{n}.xml" Type="worksheet"/>'
                   for n in range(1, len(sheets) + 1))
    parts["xl/_rels/workbook.xml.rels"] = (
        f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
    sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
    parts["xl/sharedStrings.xml"] = f"<sst {ns}>{sst}</sst>"
    with zipfile.ZipFile(path, "w") as zf:
        for name, xml in parts.items():
            zf.writestr(name, xml)


def test_many_workbooks_read_in_parallel(spark, scratch_dir):
    _xlsx(os.path.join(scratch_dir, "jul.xlsx"), {
        "July ADHOC": [["Benefit Claimed ID", "GROSS", "Start"], ["BC 1", 10.5, 43647], ["BC2", None, "1/07/2019"]],
        "July FINANCE": [["BC Number", "GROSS"], ["BC3", 7]],
    })
    _xlsx(os.path.join(scratch_dir, "sep.xlsx"), {"Sept ADHOC": [["Start", "Benefit Claimed ID", "GROSS"],
                                                                 [43700, "BC4", True]]})
    cells = read_workbooks(spark, scratch_dir)
    first = sheet_table(cells, ["Benefit Claimed ID", "GROSS", "Start"], sheet=0).collect()
    got = sorted((r["Benefit Claimed ID"], r["GROSS"], r["Start"]) for r in first)
    assert got == [("BC 1", "10.5", "43647"), ("BC2", None, "1/07/2019"), ("BC4", "TRUE", "43700")]
    finance = sheet_table(cells, ["BC Number", "GROSS"], sheet="July FINANCE").collect()
    assert [(r["BC Number"], r["GROSS"]) for r in finance] == [("BC3", "7")]


def test_exception_sets_replace_the_previous_run(spark, scratch_dir):
    path = os.path.join(scratch_dir, "sets")
    first = spark.createDataFrame([("orphan_a", 1), ("descoped", 2)], "exception string, row_no bigint")
    sinks.write_exception_sets(first, path)
    second = spark.createDataFrame([("orphan_b", 3)], "exception string, row_no bigint")
    sinks.write_exception_sets(second, path)
    folders = sorted(d for d in os.listdir(path) if d.startswith("exception="))
    assert folders == ["exception=orphan_b"]
    assert sinks.is_complete(spark, path)


def test_csv_export_round_trip(spark, scratch_dir):
    import datetime as dt
    from decimal import Decimal

    from pyspark.sql import types as T

    from claimrecon.sources.delimited import read_csv_table

    schema = T.StructType([
        T.StructField("bcid", T.StringType()), T.StructField("name", T.StringType()),
        T.StructField("decided", T.DateType()), T.StructField("paid", T.DecimalType(18, 2)),
    ])
    rows = [("B1", "ann, NA", dt.date(2019, 1, 5), Decimal("10.50")), ("B2", None, None, None),
            ("B3", 'say "hi"', dt.date(2020, 2, 29), Decimal("-1.00"))]
    df = spark.createDataFrame(rows, schema).repartition(3)
    path = os.path.join(scratch_dir, "export")
    sinks.write_csv(df, path)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert "2019-01-05" in text and "B2,,," in text
    back = read_csv_table(spark, path, schema).collect()
    assert sorted(tuple(r) for r in back) == sorted(rows, key=lambda r: r[0])


def test_extracts_are_checked_against_their_declared_schema(spark):
    import pytest

    from claimrecon.sources.tables import SchemaMismatch, conform

    partial = spark.createDataFrame([("BC1", "C1", 1)], "benefit_claimed_id string, case_number string, row_no int")
    with pytest.raises(SchemaMismatch, match="benefits: missing declared columns"):
        conform(partial, "benefits")
    extra = spark.createDataFrame([("k", "DTH,1", None, None, 1)], "extra string, key1 string, key2_bc string, "
                                                                   "new_bc string, row_no int")
    typed = conform(extra, "crosswalk")
    assert typed.columns == ["key1", "key2_bc", "new_bc", "row_no"]
    assert dict(typed.dtypes)["row_no"] == "bigint"


def test_long_texts_shared_by_many_rows_are_stored_once(spark, scratch_dir):
    # Texts of 40,000 different words each, so that nothing but their repetition can be saved.
    texts = "array_join(transform(sequence(1, 40000), x -> sha1(concat(x, '-', id % 4))), ',')"
    rows = spark.range(0, 80, 1, 1).selectExpr("id", f"{texts} AS cases")
    sinks.write_table(rows, f"{scratch_dir}/shared", shared_texts=True)
    size = sum(p.stat().st_size for p in Path(scratch_dir, "shared").glob("*.parquet"))
    assert size < 8_000_000
