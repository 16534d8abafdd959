"""Date parsing and period arithmetic as plain Spark column expressions.

Extracts print dates as day-first text.  A value parses when, after trimming,
it has one of three shapes and names a real calendar day:

* ``d/m/yyyy`` with one- or two-digit day and month,
* ``d-Mon-yyyy`` with an English month abbreviation in any case,
* ``yyyy-mm-dd``.

Anything else (``tbc``, ``00/00/0000``, ``31/02/2019``) becomes null.  The
empty string, ``NA`` and ``N/A`` are treated as missing rather than invalid.
Manual payment sheets may also hold spreadsheet serial day numbers, counted
from 1899-12-30.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that means "no value" rather than "bad value".
MISSING_DATE_TEXT = ("", "NA", "N/A")

_DMY_SLASH = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_DMY_MON = r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DIGITS = r"^[0-9]{1,7}$"

# Serial day 2958465 is 9999-12-31, the last day a date column can hold.
_SERIAL_EPOCH = "1899-12-30"
_SERIAL_MAX = 2958465


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """Parse day-first date text; null when it is missing or not a real date."""
    t = F.trim(_col(c))
    return F.coalesce(
        F.when(t.rlike(_DMY_SLASH), F.try_to_date(t, "d/M/yyyy")),
        F.when(t.rlike(_DMY_MON), F.try_to_date(t, "d-MMM-yyyy")),
        F.when(t.rlike(_ISO), F.try_to_date(t, "yyyy-MM-dd")),
    )


def parse_serial_date(c: Column | str) -> Column:
    """Parse a spreadsheet cell: all digits is a serial day number, else day-first text."""
    t = F.trim(_col(c))
    n = F.when(t.rlike(_DIGITS), t.try_cast("int"))
    serial = F.when(n <= _SERIAL_MAX, F.date_add(F.lit(_SERIAL_EPOCH).cast("date"), n))
    return F.when(t.rlike(r"^[0-9]+$"), serial).otherwise(parse_date(t))


def is_missing_text(c: Column | str) -> Column:
    """True for null, empty, ``NA`` or ``N/A`` (after trimming)."""
    col = _col(c)
    return col.isNull() | F.trim(col).isin(*MISSING_DATE_TEXT)


def date_parse_fails(c: Column | str, serial: bool = False) -> Column:
    """True when text is present but does not parse as a date."""
    parsed = parse_serial_date(c) if serial else parse_date(c)
    return ~is_missing_text(c) & parsed.isNull()


def add_months_exact(d: Column, months: Column) -> Column:
    """``d`` plus ``months`` months; null when the target month lacks ``d``'s day."""
    moved = F.add_months(d, months)
    return F.when(F.dayofmonth(moved) == F.dayofmonth(d), moved)


def add_period(d: Column, n: Column, unit: Column) -> Column:
    """Add ``n`` days, weeks, months or years to ``d``; unknown or null units mean days."""
    return (
        F.when(unit.isin("Week", "Weeks"), F.date_add(d, n * 7))
        .when(unit.isin("Month", "Months"), add_months_exact(d, n))
        .when(unit.isin("Year", "Years"), add_months_exact(d, n * 12))
        .otherwise(F.date_add(d, n))
    )


def fractional_months(start: Column, end: Column) -> Column:
    """Length of [start, end] in months using real month lengths.

    Whole months ``m`` are the largest count with ``start + m months <= end``
    (month ends clamp); the remaining days are divided by the length of the
    next one-month step.  February 1 to February 15 is 0.5.
    """
    guess = (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))
    whole = F.when(F.add_months(start, guess) > end, guess - 1).otherwise(guess)
    base = F.add_months(start, whole)
    step = F.datediff(F.add_months(start, whole + 1), base)
    rest = F.datediff(end, base)
    return F.when(start.isNotNull() & end.isNotNull(), whole.cast("double") + rest.cast("double") / step.cast("double"))


def run_date_in_text(c: Column | str) -> Column:
    """The last `` d/m/yyyy`` date printed in a report trailer text, parsed day-first."""
    found = F.regexp_extract_all(_col(c), F.lit(r" ([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})"), 1)
    return parse_date(F.try_element_at(found, F.lit(-1)))


def iso_or_na(d: Column) -> Column:
    """ISO text of a date, or ``NA`` for null, as the case system prints keys."""
    return F.coalesce(F.date_format(d, "yyyy-MM-dd"), F.lit("NA"))


def sql_parse_date(x: str) -> str:
    """The :func:`parse_date` rule as DuckDB SQL text over expression ``x`` (for reference queries)."""
    t = f"trim({x})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN try_strptime({t}, '%d/%m/%Y')::DATE "
        f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}') "
        f"THEN try_strptime({t}, '%d-%b-%Y')::DATE "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN try_strptime({t}, '%Y-%m-%d')::DATE END)"
    )


def sql_parse_serial_date(x: str) -> str:
    """The :func:`parse_serial_date` rule as DuckDB SQL text."""
    t = f"trim({x})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]+') THEN "
        f"(CASE WHEN length({t}) <= 7 AND {t}::INTEGER <= {_SERIAL_MAX} "
        f"THEN DATE '{_SERIAL_EPOCH}' + {t}::INTEGER END) "
        f"ELSE {sql_parse_date(x)} END)"
    )
