"""Comparison helpers for query results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

EXTRACTS = (
    "open_claims", "closed_claims", "feed_claims", "code_maps", "benefits", "case_parties", "payments",
    "payment_lines", "diagnoses", "payment_extracts", "member_records", "crosswalk",
)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every extract of ``base`` registered as a view."""
    con = duckdb.connect()
    for name in EXTRACTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.date().isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    got = rel.columns
    assert got == columns, f"reference columns {got} != query columns {columns}"
    return sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=repr)


def extract(spark, name: str, rows: list[dict]):
    """A typed extract frame from partial rows (missing columns are null)."""
    from claimrecon.sources.schemas import EXTRACT_SCHEMAS

    schema = EXTRACT_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


REGISTER_TYPES = {
    "date_of_birth": "date", "date_of_event": "date", "date_notified": "date", "date_reported": "date",
    "decision_date": "date", "closed_date": "date", "end_of_benefit_period": "date", "date_joined_fund": "date",
    "first_payment_date": "date", "last_payment_date": "date", "processed_date": "date",
    "report_run_date": "date", "waiting_period": "int", "benefit_amount": "decimal(22,6)",
    "amount_paid": "decimal(18,2)",
}


def register_frame(spark, rows: list[dict]):
    """A claim-register frame from partial rows."""
    from pyspark.sql import types as T

    from claimrecon.plans.bind import REGISTER_COLUMNS

    def typ(c):
        t = REGISTER_TYPES.get(c, "string")
        return {"date": T.DateType(), "int": T.IntegerType(), "string": T.StringType()}.get(
            t, T.DecimalType(*[int(x) for x in t[8:-1].split(",")]) if t.startswith("decimal") else T.StringType()
        )

    schema = T.StructType([T.StructField(c, typ(c), True) for c in REGISTER_COLUMNS])
    return spark.createDataFrame([tuple(r.get(c) for c in REGISTER_COLUMNS) for r in rows], schema)
