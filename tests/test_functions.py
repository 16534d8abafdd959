"""Date parsing and period arithmetic on hand-computed values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from claimrecon.functions.dates import (
    add_period,
    date_parse_fails,
    fractional_months,
    parse_date,
    parse_serial_date,
)
from claimrecon.functions.text import DATABASE_STATUS_RULES, RETURN_TYPE_SUFFIXES, claim_type_from_name, first_match

D = dt.date


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_day_first_shapes(spark):
    values = ["01/02/2019", "1/2/2019", " 01/02/2019 ", "10-APR-2019", "1-apr-2019", "2019-02-03",
              "31/02/2019", "00/00/0000", "tbc", "NA", "", None, "2019-2-3", "12/13/2019"]
    got = _one(spark, parse_date("v"), values)
    assert got == [D(2019, 2, 1), D(2019, 2, 1), D(2019, 2, 1), D(2019, 4, 10), D(2019, 4, 1), D(2019, 2, 3),
                   None, None, None, None, None, None, None, None]


def test_serial_day_numbers(spark):
    got = _one(spark, parse_serial_date("v"), ["43647", "1/07/2019", "tbc", "99999999", None])
    assert got == [D(2019, 7, 1), D(2019, 7, 1), None, None, None]


def test_missing_text_is_not_a_failure(spark):
    got = _one(spark, date_parse_fails("v"), ["", "NA", "N/A", " ", None, "tbc", "31/02/2019", "01/01/2019"])
    assert got == [False, False, False, False, False, True, True, False]


def test_fractional_months_uses_real_month_length(spark):
    df = spark.createDataFrame([(D(2019, 2, 1), D(2019, 2, 15)), (D(2019, 1, 31), D(2019, 2, 28)),
                                (D(2019, 1, 15), D(2021, 1, 15)), (None, D(2020, 1, 1))], "a date, b date")
    got = [r[0] for r in df.select(fractional_months(F.col("a"), F.col("b"))).collect()]
    assert got[0] == 0.5
    assert got[1] == 1.0
    assert got[2] == 24.0
    assert got[3] is None


def test_adding_a_month_to_a_missing_day_is_null(spark):
    df = spark.createDataFrame([(D(2019, 1, 31), 1, "Month"), (D(2019, 1, 1), 2, "Weeks"),
                                (D(2016, 2, 29), 1, "Year"), (D(2019, 1, 1), 30, None)], "d date, n int, u string")
    got = [r[0] for r in df.select(add_period(F.col("d"), F.col("n"), F.col("u"))).collect()]
    assert got == [None, D(2019, 1, 15), None, D(2019, 1, 31)]


def test_benefit_names_map_in_order(spark):
    names = ["Accidental Death Benefit", "Terminal Illness Benefit", "Additional Income Protection",
             "Hospital Cover", "Funeral Advancement", None, "super contribution - life cover"]
    got = _one(spark, claim_type_from_name("v"), names)
    assert got == ["Death", "Death", "DII", "Hospital Benefit", "Funeral Advancement", None, "Death"]


def test_database_status_rules(spark):
    got = _one(spark, first_match("v", DATABASE_STATUS_RULES),
               ["Admitted then settled", "Withdrawn by member", "Undetermined - awaiting info", "Open", None])
    assert got == ["Decline", "Withdraw", None, "Open", None]


def test_return_type_suffixes(spark):
    got = _one(spark, F.regexp_replace("v", RETURN_TYPE_SUFFIXES, ""), ["DII-Any", "TPD-Own", "Trauma-Other", "Death"])
    assert got == ["DII", "TPD", "Trauma", "Death"]
