"""Run parameters: reporting dates and the vocabularies the jobs match on."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class RunParams:
    """Dates that scope one reconciliation run.

    ``period_start``/``legacy_end`` scope the legacy job, ``cutover`` is the
    first day payments come from the case system, ``case_end`` is the as-of
    date of the case job.  ``ledger_end`` is the as-of date of the ledger
    variant of the case job, which also uses it as its payment cut-off.
    """

    period_start: dt.date = dt.date(2014, 1, 1)
    legacy_end: dt.date = dt.date(2019, 6, 7)
    cutover: dt.date = dt.date(2019, 6, 8)
    case_end: dt.date = dt.date(2019, 11, 13)
    ledger_end: dt.date = dt.date(2019, 9, 30)
    # Earlier as-of date of the case job that the movement report compares with case_end.
    compared_end: dt.date = dt.date(2019, 9, 30)
    # Register claims decided within this many years of case_end are recent.
    recent_years: int = 5
    # Corrections of known quirks of the original report job; off by default so
    # results match the established reports.
    # Drop legacy claims whose mapped outcome is "Exclude" (instead of keeping them).
    drop_excluded_outcomes: bool = False
    # Match manual payment sheets on ids with white space removed, as the orphan audit does.
    strip_manual_ids: bool = False
    # Remove benefits whose closed reason marks them for exclusion from the benefit table.
    remove_descoped: bool = False
    # Keep the case system's roll-up labels on register rows that merge both systems.
    keep_rollup_labels_on_merge: bool = False
    # Roll riders up per key with every rider counted once and credited to one parent.
    corrected_rollups: bool = False
    # Restrict the register to these scheme numbers (empty: every scheme).
    scheme_scope: tuple[str, ...] = ()
    # Keep only claims decided within recent_years of case_end, or still undecided.
    recent_only: bool = False

    def for_ledger(self) -> "RunParams":
        """Parameters of the ledger variant: the case job ends at the ledger cut-off."""
        return replace(self, case_end=self.ledger_end)


DEFAULT = RunParams()

# Placeholder first or last names (lower case) that mark dummy legacy members.
PLACEHOLDER_NAMES = ("not", "use", "bulk member 1", "bulk", "member", "do not", "do not use", "not use")

# Case-system benefit statuses that mean "decision pending".
PENDING_STATUSES = (
    "Pending",
    "Under Assessment",
    "Re-insurer Approval Required",
    "Submitted for Approval",
    "Trustee Referral Required",
    "Trustee Referral Completed",
    "Approval Rejected",
)

# Payment header statuses whose contributions count as paid.
PAID_HEADER_STATUSES = ("Processed", "Approved", "Released")

# Closed reasons that mark a benefit for exclusion; benefit statuses that do (none).
EXCLUDED_CLOSED_REASONS = ("Not a Legitimate Benefit", "Duplicate Claim in the Administration System")
EXCLUDED_BENEFIT_STATUSES: tuple[str, ...] = ()

# The four manual payment sheets, in the order they are listed.
MANUAL_SHEETS = ("adhoc_jul_aug", "finance_jul_aug", "adhoc_sep", "finance_sep")

# Outcomes that count as "not yet determined" in the quality rules.
UNDETERMINED_OUTCOMES = ("Open", "Pending", "Under Assessment")
