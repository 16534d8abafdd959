"""Printed CSV reports, held line by line, as records and as typed extracts.

A report file starts with banner lines and a header, and may end with trailer
lines.  Its columns may stand in any order, so values go by header text.  Lines
are parsed one by one, so a large file spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimrecon.operators.relational import once_per_row
from claimrecon.sources.delimited import NULL_TOKENS
from claimrecon.sources.schemas import EXTRACT_SCHEMAS


@dataclass(frozen=True)
class Layout:
    """Lines around a report's records, the extract it fills, and the extract's column for each header.

    Without ``columns``, a header is the column's own name in words, in any case.
    """

    banner_lines: int
    trailer_lines: int
    extract: str
    columns: dict[str, str] = field(default_factory=dict)
    constants: dict[str, str] = field(default_factory=dict)

    def header_of(self, column: str) -> str | None:
        """The header of an extract's column, in lower case without white space; None if the report lacks it."""
        if not self.columns:
            return column.replace("_", "")
        return next((header.lower() for header, name in self.columns.items() if name == column), None)


LAYOUTS = {
    "open": Layout(3, 0, "open_claims", {
        "SchemeNumber": "scheme_number", "MemberNumber": "member_number", "ClaimType": "claim_type",
        "FirstName": "first_name", "LastName": "last_name", "DateNotifiedofClaim": "date_notified",
        "MonthlySumInsured(GSC)": "monthly_sum_insured",
    }, {"report": "current"}),
    "closed": Layout(4, 0, "closed_claims", {
        "PolicyNumber": "policy_number", "MemberNumber": "member_number", "ClaimType": "claim_type",
        "CustomerName": "customer_name", "DecisionDate": "decision_date", "InsuredAmount": "insured_amount",
        "ReasonforClosure": "reason_for_closure",
    }, {}),
    "payments": Layout(7, 0, "payment_extracts", {
        "SchemeNumber": "scheme_number", "MemberNumber": "member_number", "PaymentType": "payment_type",
        "ProcessedDate": "processed_date", "GrossPaymentAmount": "gross_amount",
    }, {"source": "legacy"}),
    "benefits": Layout(0, 5, "benefits", {
        "BCID": "benefit_claimed_id", "CaseNumber": "case_number", "BenefitName": "benefit_name",
        "BenefitAmount": "benefit_amount", "ClosedReason": "closed_reason", "DateofEvent": "date_of_event",
    }, {}),
}

# The case system's reports; claimants and policies each fill a part of case_parties.
CASE_LAYOUTS = {
    "benefits": Layout(0, 5, "benefits"),
    "claimants": Layout(0, 5, "case_parties"),
    "policies": Layout(0, 5, "case_parties"),
    "payments": Layout(0, 5, "payments"),
    "contributions": Layout(0, 5, "payment_lines"),
    "diagnoses": Layout(0, 0, "diagnoses"),
}


def _fields(line: Column) -> Column:
    """The fields of a CSV line, without quotes and outer spaces; missing ones are null."""
    quoted = r' *"(?:[^"]++|"")*+" *(?=,|$)'
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(rf",({quoted}|[^,]*+)"), 1)

    def plain(field: Column) -> Column:
        text = F.trim(field)
        inner = F.replace(F.regexp_extract(text, r'(?s)^"(.*)"$', 1), F.lit('""'), F.lit('"'))
        value = F.trim(F.when(text.startswith('"') & text.endswith('"'), inner).otherwise(text))
        return F.when(~value.isin(*NULL_TOKENS), value)

    return F.transform(found, plain)


def _by_report(layouts: Mapping[str, Layout], part: str) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for name, a in layouts.items() for x in (name, getattr(a, part))]), F.col("report"))


def report_records(lines: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS) -> DataFrame:
    """Records and trailers of printed reports (``row_no, report, file, line_no, text``).

    Returns ``report, file, record_no, row_no, trailer, fields``: records count
    from 1 in each file, ``row_no`` runs through all files of a report by name,
    ``trailer`` is the text of a trailer line, and ``fields`` pairs each header
    text, without white space, with its value.  Lines delivered twice count once.
    """
    known = once_per_row(lines.where(F.col("report").isin(*layouts)))
    first = _by_report(layouts, "banner_lines") + 1
    files = known.groupBy("report", "file").agg(
        F.max("line_no").alias("_end"), F.max(F.when(F.col("line_no") == first, F.col("text"))).alias("_header")
    )
    earlier = Window.partitionBy("report").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    names = F.transform(_fields(F.col("_header")), lambda h: F.regexp_replace(h, r"(?U)\s", ""))
    headed = files.select(
        "report", "file", (F.col("_end") - _by_report(layouts, "trailer_lines")).alias("_last"), names.alias("_names"),
        F.coalesce(F.sum("_end").over(earlier), F.lit(0)).alias("_before"),
    )
    is_trailer = F.col("line_no") > F.col("_last")
    pairs = F.zip_with("_names", _fields(F.col("text")), lambda n, v: F.struct(n.alias("column_name"), v.alias("value")))
    return known.where(F.col("line_no") > first).join(headed, ["report", "file"]).select(
        "report",
        "file",
        F.when(~is_trailer, F.col("line_no") - first).alias("record_no"),
        (F.col("_before") + F.col("line_no")).alias("row_no"),
        F.when(is_trailer, F.col("text")).alias("trailer"),
        F.when(~is_trailer, F.filter(pairs, lambda p: p["column_name"].isNotNull() & p["value"].isNotNull())).alias("fields"),
    )


def report_extract(records: DataFrame, report: str, layouts: Mapping[str, Layout] = LAYOUTS) -> DataFrame:
    """The typed extract that one report's records fill; columns that it doesn't print are null.

    The trailer lines of benefit reports stand in the first text column, as the
    run date is read from them; those of other reports are left out.
    """
    layout = layouts[report]
    fields = EXTRACT_SCHEMAS[layout.extract].fields
    first = next(f.name for f in fields if layout.header_of(f.name))
    keeps_trailers = layout.extract == "benefits"

    def column(name: str) -> Column:
        if name == "row_no":
            return F.col("row_no")
        if name in layout.constants:
            return F.lit(layout.constants[name])
        header = layout.header_of(name)
        if header is None:
            return F.lit(None)
        value = F.get(F.filter("fields", lambda p: F.lower(p["column_name"]) == header), F.lit(0))["value"]
        return F.coalesce("trailer", value) if name == first and keeps_trailers else value

    own = records.where(F.col("report") == report)
    if not keeps_trailers:
        own = own.where(F.col("trailer").isNull())
    return own.select(*[column(f.name).try_cast(f.dataType).alias(f.name) for f in fields])


def case_parties(claimants: DataFrame, policies: DataFrame) -> DataFrame:
    """Every pairing of a case's claimant and policy records, with nulls for a side that the case lacks."""
    c, p = claimants.alias("c"), policies.alias("p")
    return c.join(p, F.col("c.case_number") == F.col("p.case_number"), "full").select(
        *[F.coalesce(f"c.{name}", f"p.{name}").alias(name) for name in claimants.columns]
    )
