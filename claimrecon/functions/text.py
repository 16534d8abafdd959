"""Ordered text rules: first matching pattern wins, unmatched text passes through."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A rule is (regex, result); result None maps the value to null.
Rule = tuple[str, "str | None"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_match(c: Column | str, rules: Sequence[Rule], otherwise: Column | None = None) -> Column:
    """Map ``c`` by the first rule whose regex finds a match; else ``otherwise`` (default ``c``).

    A null input never matches (``rlike`` on null is null and ``when`` skips it).
    """
    col = _col(c)
    expr = None
    for pattern, result in rules:
        value = F.lit(result).cast("string")
        expr = F.when(col.rlike(pattern), value) if expr is None else expr.when(col.rlike(pattern), value)
    fallback = col if otherwise is None else otherwise
    return fallback if expr is None else expr.otherwise(fallback)


def contains_ci(c: Column | str, needle: str) -> Column:
    """Case-insensitive substring test; null stays null."""
    return F.lower(_col(c)).contains(needle.lower())


def never_null(pred: Column) -> Column:
    """A predicate where null counts as false, as list and pattern tests behave in the reports."""
    return F.coalesce(pred, F.lit(False))


def na_text(c: Column | str) -> Column:
    """Text with null printed as ``NA``."""
    return F.coalesce(_col(c).cast("string"), F.lit("NA"))


# Claim-status wording of each override feed, mapped to Admit, Decline, Withdraw
# or null ("still undetermined").  Rules apply in order.
DATABASE_STATUS_RULES: tuple[Rule, ...] = (
    (r"(?i)decline|settle", "Decline"),
    (r"(?i)withdra", "Withdraw"),
    (r"(?i)Undetermine", None),
    (r"(?i)admit", "Admit"),
)
SUBMISSION_STATUS_RULES: tuple[Rule, ...] = ((r"^Undetermined$", None),)
RETURN_STATUS_RULES: tuple[Rule, ...] = (
    (r"admitted \(excluding", "Admit"),
    (r"(?i)contractual|exclusion|eligibility|innocent|fraud|settlement|gratia|decline", "Decline"),
    (r"(?i)withdraw", "Withdraw"),
    (r"(?i)undetermined", None),
)
FEED_STATUS_RULES = {
    "database": DATABASE_STATUS_RULES,
    "submission": SUBMISSION_STATUS_RULES,
    "return": RETURN_STATUS_RULES,
}

# Benefit-name fragments (case-insensitive, first match wins) and the claim
# type each implies; a name matching none keeps its own text.
BENEFIT_NAME_CLAIM_TYPES: tuple[tuple[str, str], ...] = (
    ("Income Protection", "DII"),
    ("Business Expense", "Business Expense"),
    ("Terminal Illness", "Death"),
    ("Critical Illness", "Critical Illness"),
    ("Total and Permanent Disability", "TPD"),
    ("Involuntary Unemployment", "Involuntary Unemployment"),
    ("Disablement", "TPD"),
    ("Death Benefit", "Death"),
    ("Life Cover", "Death"),
    ("Accidental Death", "Accidental Death"),
    ("Accidental Injury", "Accidental Injury"),
    ("Premium Waiver", "Premium Waiver"),
    ("Super Contribution", "Super Contribution"),
    ("Hospital", "Hospital Benefit"),
)


def claim_type_from_name(name: Column | str) -> Column:
    """Claim type implied by a benefit name (see ``BENEFIT_NAME_CLAIM_TYPES``)."""
    col = _col(name)
    expr = None
    for fragment, claim_type in BENEFIT_NAME_CLAIM_TYPES:
        hit = contains_ci(col, fragment)
        expr = F.when(hit, F.lit(claim_type)) if expr is None else expr.when(hit, F.lit(claim_type))
    return expr.otherwise(col)


# Return-feed claim types carry a definition suffix that legacy types lack.
RETURN_TYPE_SUFFIXES = r"-Any|-Own|-Other|-Personal"
