"""Named queries over a folder of raw extracts.

Every function takes ``(spark, base)``, where ``base`` holds the extracts as
``<name>.parquet``, and returns a DataFrame with a fixed set of columns.  The
jobs in ``claimrecon.plans`` do the work; these functions pick the published
columns of one step.  Whole jobs and exception sets save their tables and
exports in place of those of the previous run, and return what they saved.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrecon.params import DEFAULT
from claimrecon.plans import bind, cases, dependencies, jobs, legacy, matching, paid, patterns, reports
from claimrecon.session import stage_table
from claimrecon.sources import sinks
from claimrecon.sources.tables import Extracts

P = DEFAULT


def _ext(spark: SparkSession, base: str) -> Extracts:
    return Extracts(spark, base)


def _case(spark: SparkSession, base: str) -> cases.CaseJob:
    return cases.CaseJob(_ext(spark, base), P)


def _legacy(spark: SparkSession, base: str) -> legacy.LegacyJob:
    return legacy.LegacyJob(_ext(spark, base), P)


def _bind(spark: SparkSession, base: str) -> bind.BindJob:
    ext = _ext(spark, base)
    case = cases.CaseJob(ext, P)
    # The legacy and case chains share no step: build them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        legacy_claims = pool.submit(lambda: legacy.LegacyJob(ext, P).legacy_claims())
        benefits = pool.submit(lambda: stage_table(case.register_benefits()))
        return bind.BindJob(legacy_claims.result(), ext["crosswalk"], benefits.result(), cases.report_run_date(ext["benefits"]))


def _register(spark: SparkSession, base: str) -> DataFrame:
    return stage_table(_bind(spark, base).register)


def _save_register(spark: SparkSession, base: str, out: str, use_ledger: bool = False) -> DataFrame:
    """Run the bind job on newly saved inputs."""
    ext = _ext(spark, base)
    jobs.save_register_inputs(ext, P, out, use_ledger)
    return jobs.run_bind_job(spark, ext, out, P)


def _quality_results(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Exception register and exception counts of the saved claim register."""
    with jobs.new_results(spark, "register") as out:
        _save_register(spark, base, out)
        return jobs.run_quality_job(spark, out)


REGISTER_KEY_COLUMNS = ("scheme_number", "scheme_name", "member_number", "bcid", "claim_type", "date_of_event",
                        "outcome", "benefit_amount", "amount_paid")


# --------------------------------------------------------------------------- case job


def benefit_trailer_strip(spark: SparkSession, base: str) -> DataFrame:
    """Benefit extract without trailer records and re-deliveries."""
    return cases.benefit_trailer_strip(_ext(spark, base)["benefits"]).select(
        "row_no", "benefit_claimed_id", "case_number", "benefit_name", "benefit_amount"
    )


def report_run_date(spark: SparkSession, base: str) -> DataFrame:
    """The case extract's run date from its trailer."""
    return cases.report_run_date(_ext(spark, base)["benefits"])


def case_payment_totals(spark: SparkSession, base: str) -> DataFrame:
    """Case-system payments per benefit after the cut-over."""
    return _case(spark, base).case_totals


def latest_case_diagnosis(spark: SparkSession, base: str) -> DataFrame:
    """Cause of claim per case from its latest qualifying diagnosis."""
    return cases.latest_case_diagnosis(_ext(spark, base)["diagnoses"])


def manual_sheets_conform(spark: SparkSession, base: str) -> DataFrame:
    """The four manual payment sheets as one typed table."""
    return cases.manual_sheets_conform(_ext(spark, base)["payment_extracts"])


def orphan_side_payments(spark: SparkSession, base: str) -> DataFrame:
    """Manual payments naming no Group benefit, saved as one exception set per sheet."""
    with jobs.new_results(spark, "orphan-payments") as out:
        return sinks.write_exception_sets(_case(spark, base).orphans, out, "sheet")


def benefit_manual_payments(spark: SparkSession, base: str) -> DataFrame:
    """Case plus manual payments per Group benefit."""
    return _case(spark, base).paid.select(
        "benefit_claimed_id", "manual_paid", "amount_paid", "first_payment_date", "last_payment_date"
    )


def descoped_paid_benefits(spark: SparkSession, base: str) -> DataFrame:
    """Paid benefits whose closed reason marks them for exclusion, saved as an exception set."""
    found = _case(spark, base).descoped.drop("row_no").withColumn("exception", F.lit("descoped_with_payment"))
    with jobs.new_results(spark, "descoped-benefits") as out:
        return sinks.write_exception_sets(found, out).drop("exception")


def benefit_classify(spark: SparkSession, base: str) -> DataFrame:
    """Claim type, tier, open flag, reported date and roll-up keys per Group benefit."""
    return _case(spark, base).classified.select(
        "benefit_claimed_id", "claim_type", "benefit_amount", "open_status", "date_reported", "tier", "add_key", "sc_key"
    )


def benefit_rollback_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Group benefits rolled back to the case job's end date."""
    return _case(spark, base).rolled_back.select(
        "benefit_claimed_id", "benefit_claimed_status", "closed_reason", "closed_reason_category",
        "initial_decision", "open_status",
    )


def benefit_outcome(spark: SparkSession, base: str) -> DataFrame:
    """Outcome per Group benefit."""
    return _case(spark, base).with_outcome.select(
        "benefit_claimed_id", "benefit_claimed_status", "closed_reason_category", "outcome"
    )


def possible_duplicate_claims(spark: SparkSession, base: str) -> DataFrame:
    """Benefits sharing a policy and claim type, with the group's case numbers."""
    job = _case(spark, base)
    return cases.with_duplicate_cases(job.flagged, job.with_outcome).select(
        "benefit_claimed_id", "policy", "claim_type", "possible_duplicate", "dup_cases"
    )


def benefit_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Claimant, policy, scheme name and cause per Group benefit."""
    return _case(spark, base).enriched.select(
        "benefit_claimed_id", "case_number", "first_name", "middle_name", "last_name", "birth_date", "gender",
        "scheme", "scheme_name", "date_joined_fund", "legacy_claim_number", "cause",
    )


def benefit_rollup_prechecks(spark: SparkSession, base: str) -> DataFrame:
    """Roll-up warning labels per Group benefit (computed on the classified benefits)."""
    job = _case(spark, base)
    return cases.benefit_rollup_prechecks(job.classified).select("benefit_claimed_id", "sc_additional_exceptions")


def super_contribution_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Super-contribution riders folded into their parent benefits."""
    return _case(spark, base).sc_rolled.select(
        "benefit_claimed_id", "benefit_amount", "sum_insured", "amount_paid",
        "benefit_amount_core_sc", "sum_insured_core_sc", "amount_paid_core_sc",
    )


def additional_benefit_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Additional benefits folded into their core benefits."""
    return _case(spark, base).rolled_up.select(
        "benefit_claimed_id", "benefit_amount_add", "outcome_add", "benefit_amount_total",
        "sum_insured_total", "amount_paid_total",
    )


def additional_rollup_audit(spark: SparkSession, base: str) -> DataFrame:
    """Benefits that absorbed an Additional benefit, for review."""
    return _case(spark, base).audit.select(*cases.AUDIT_COLUMNS)


def benefit_scope(spark: SparkSession, base: str) -> DataFrame:
    """Rolled-up benefits in scope of the case job."""
    return _case(spark, base).scoped.select("benefit_claimed_id", "case_type", "case_status", "date_of_notification")


def case_exception_sets(spark: SparkSession, base: str) -> DataFrame:
    """The case job's exception sets, each saved in its own folder and tagged by set name."""
    with jobs.new_results(spark, "exception-sets") as out:
        return sinks.write_exception_sets(_case(spark, base).exception_sets(), out)


def case_benefits_build(spark: SparkSession, base: str) -> DataFrame:
    """The benefit table that the whole case job saves, beside its exception sets, audit and export."""
    with jobs.new_results(spark, "case") as out:
        return jobs.run_case_job(_ext(spark, base), P, out)


# --------------------------------------------------------------------------- ledger variant


def case_ledger_benefits_build(spark: SparkSession, base: str) -> DataFrame:
    """The benefit table that the ledger variant of the case job saves in the case job's place."""
    with jobs.new_results(spark, "case") as out:
        benefits = jobs.run_case_ledger_job(_ext(spark, base), P, out)
    return benefits.select(
        "benefit_claimed_id", "case_number", "claim_type", "outcome", "benefit_amount_total", "amount_paid_total",
        "first_payment_date", "last_payment_date", "last_processed_date", "date_joined_fund", "birth_date",
        "gender", "occupation_class",
    )


# --------------------------------------------------------------------------- legacy job


def unmapped_claim_types(spark: SparkSession, base: str) -> DataFrame:
    """Raw legacy claim-type codes missing from the claim-type map."""
    return legacy.unmapped_claim_types(_ext(spark, base))


def closed_claims_clean(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned legacy closed claims."""
    return _legacy(spark, base).closed.select(
        "member_number", "claim_type", "policy_number", "policy_name", "customer_name", "gender", "date_of_birth",
        "date_of_claim", "date_notified", "decision_date", "finalised_date", "insured_amount",
        "total_gross_payment", "cause_of_claim", "decision", "reason_for_closure",
    )


def closed_claim_repeated_keys(spark: SparkSession, base: str) -> DataFrame:
    """Closed-claim keys dropped because they repeat."""
    ext = _ext(spark, base)
    return legacy.closed_claim_repeated_keys(ext["closed_claims"], ext["code_maps"], P.legacy_end)


def legacy_payment_totals(spark: SparkSession, base: str) -> DataFrame:
    """Legacy payments per claim key."""
    return _legacy(spark, base).payments.select(
        "member_number", "claim_type", "amount_paid", "processed_date", "first_payment_date",
        "last_payment_date", "multiple_payments",
    )


def legacy_sum_insured(spark: SparkSession, base: str) -> DataFrame:
    """Sum insured of each open or historical legacy claim."""
    ext = _ext(spark, base)
    return legacy.legacy_sum_insured(ext["open_claims"], ext["code_maps"])


def open_claims_clean(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned current legacy open claims."""
    return _legacy(spark, base).open


def history_claims_clean(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned historical legacy snapshot."""
    return _legacy(spark, base).history


def open_with_missing_history(spark: SparkSession, base: str) -> DataFrame:
    """Open claims plus historical claims not currently open."""
    return _legacy(spark, base).open_all.select(
        "row_no", "member_number", "claim_type", "sum_insured", "date_incurred", "date_notified", "open_flag"
    )


def open_closed_merge(spark: SparkSession, base: str) -> DataFrame:
    """Open and closed legacy claims merged with payments."""
    return _legacy(spark, base).merged.select(
        "member_number", "claim_type", "scheme_number", "scheme_name", "name", "gender", "date_of_birth",
        "date_incurred", "date_notified", "decision_date", "finalised_date", "sum_insured", "amount_paid",
        "cause_of_claim", "decision", "reason_for_closure", "first_payment_date", "last_payment_date",
        "processed_date", "multiple_payments", "open_flag",
    )


def history_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Merged legacy claims filled from the historical snapshot."""
    return _legacy(spark, base).backfilled.select("member_number", "claim_type", *legacy.HISTORY_FILL_FIELDS)


def legacy_outcome_classify(spark: SparkSession, base: str) -> DataFrame:
    """Legacy claims with their mapped outcome."""
    return _legacy(spark, base).classified.select(
        "member_number", "claim_type", "decision", "reason_for_closure", "outcome"
    )


def feed_status_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Override-feed statuses in outcome wording."""
    return legacy.feed_status_normalize(_ext(spark, base)["feed_claims"])


_OVERRIDE_COLUMNS = ("member_number", "claim_type", "date_incurred", "date_notified", "decision_date",
                     "sum_insured", "outcome", "amount_paid")


def database_feed_override(spark: SparkSession, base: str) -> DataFrame:
    """Legacy claims after the claims-database feed."""
    return _legacy(spark, base).after_database.select(*_OVERRIDE_COLUMNS)


def submission_feed_override(spark: SparkSession, base: str) -> DataFrame:
    """Legacy claims after the regulator submission feed."""
    return _legacy(spark, base).after_submission.select(*_OVERRIDE_COLUMNS)


def return_feed_override(spark: SparkSession, base: str) -> DataFrame:
    """Legacy claims after the regulator return feed."""
    return _legacy(spark, base).after_return.select(*_OVERRIDE_COLUMNS)


def legacy_open_closed_status(spark: SparkSession, base: str) -> DataFrame:
    """Open or Closed status of each corrected legacy claim."""
    return _legacy(spark, base).claims.select("member_number", "claim_type", "open_flag", "status")


def legacy_claims_build(spark: SparkSession, base: str) -> DataFrame:
    """The claim table that the whole legacy job saves, beside its cleaned inputs and export."""
    with jobs.new_results(spark, "legacy") as out:
        return jobs.run_legacy_job(_ext(spark, base), P, out)


# --------------------------------------------------------------------------- bind job


def crosswalk_clean(spark: SparkSession, base: str) -> DataFrame:
    """Legacy key to benefit id crosswalk."""
    return bind.crosswalk_clean(_ext(spark, base)["crosswalk"])


def legacy_case_merge(spark: SparkSession, base: str) -> DataFrame:
    """Legacy claims merged with their crosswalked case benefits."""
    return _bind(spark, base).merged


def outcome_label_harmonize(spark: SparkSession, base: str) -> DataFrame:
    """Merged rows with harmonised outcome labels and claim types."""
    return _bind(spark, base).harmonized.select("bcid", "member_number", "claim_type", "outcome")


def case_only_append(spark: SparkSession, base: str) -> DataFrame:
    """Merged rows plus unlinked case benefits."""
    return _register(spark, base).select(
        "bcid", "member_number", "name", "claim_type", "legacy_claim_number_cv", "benefit_amount", "amount_paid",
        "outcome",
    )


def claim_register_build(spark: SparkSession, base: str) -> DataFrame:
    """The 29-column claim register, saved as a typed table and exported as CSV."""
    with jobs.new_results(spark, "register") as out:
        return _save_register(spark, base, out)


# --------------------------------------------------------------------------- quality and reports


def exception_register_build(spark: SparkSession, base: str) -> DataFrame:
    """The exception register of the saved claim register, exported as CSV."""
    exceptions, _ = _quality_results(spark, base)
    return exceptions.select(
        "scheme_number", "member_number", "bcid", "claim_type", "date_incurred", "outcome", "benefit_amount",
        "amount_paid", "tender_exceptions", "claims_exceptions", "claims_reviewed_flag",
    )


def exception_frequency_report(spark: SparkSession, base: str) -> DataFrame:
    """Claims-profile label counts, most frequent first, written as a tab-separated report."""
    _, counts = _quality_results(spark, base)
    return counts.orderBy(F.desc("number_of_cases"), "exception")


def date_parse_failures(spark: SparkSession, base: str) -> DataFrame:
    """Date texts of the raw extracts that are not dates."""
    return reports.date_parse_failures(_ext(spark, base))


def scheme_scoped_register(spark: SparkSession, base: str) -> DataFrame:
    """Register rows of two example schemes."""
    return reports.scheme_scoped_register(_register(spark, base), ("S-10000", "S-10001")).select(
        "scheme_number", "bcid", "member_number", "claim_type", "outcome"
    )


def recent_or_undecided_claims(spark: SparkSession, base: str) -> DataFrame:
    """Register claims decided in the last five years or undecided."""
    return reports.recent_or_undecided_claims(_register(spark, base), P.case_end, P.recent_years).select(
        "bcid", "member_number", "decision_date", "outcome"
    )


def scheme_claim_summary(spark: SparkSession, base: str) -> DataFrame:
    """Claims and amounts per scheme and outcome."""
    return reports.scheme_claim_summary(_register(spark, base))


def register_csv_export(spark: SparkSession, base: str) -> DataFrame:
    """Write the register and exception register as CSV and read the register export back."""
    return jobs.export_register_csv(spark, _register(spark, base))


def reconciliation_full_run(spark: SparkSession, base: str) -> DataFrame:
    """Run every stage (resuming finished ones) and return the exception counts."""
    return jobs.full_run(spark, _ext(spark, base), P).counts


def scheme_name_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Scheme number to its first listed name."""
    return cases.scheme_name_lookup(_ext(spark, base)["code_maps"])


def ledger_register_build(spark: SparkSession, base: str) -> DataFrame:
    """The claim register with paid totals from the ledger and member data over case data.

    Saved as a typed table and exported as CSV in a folder of its own.
    """
    with jobs.new_results(spark, "ledger-register") as out:
        return _save_register(spark, base, out, use_ledger=True)


def unlinked_payment_lines(spark: SparkSession, base: str) -> DataFrame:
    """Case-system payment lines that reach no Group benefit."""
    ext = _ext(spark, base)
    return cases.unlinked_payment_lines(ext["payment_lines"], ext["benefits"])


def legacy_case_outcome_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Crosswalked claims whose legacy and case outcomes disagree."""
    ext = _ext(spark, base)
    case = cases.CaseJob(ext, P)
    return bind.outcome_conflicts(
        legacy.LegacyJob(ext, P).legacy_claims(), bind.crosswalk_clean(ext["crosswalk"]), case.register_benefits()
    )


def report_files_load(spark: SparkSession, base: str) -> DataFrame:
    """Values of all printed reports by record and column; saves one typed extract per report."""
    with jobs.new_results(spark, "reports") as out:
        records = jobs.load_reports(spark, _ext(spark, base)["report_lines"], out)
    return records.select("report", "file", "record_no", F.inline("fields"))


def double_paid_periods(spark: SparkSession, base: str) -> DataFrame:
    """Days of each Group benefit that were paid once, several times or not at all."""
    job = _case(spark, base)
    return paid.double_paid_periods(job.paid_lines, job.manual, job.group)


def paid_development(spark: SparkSession, base: str) -> DataFrame:
    """Payments of all sources per claim type, year of the event and years since."""
    case, old = _case(spark, base), _legacy(spark, base)
    payments = legacy.legacy_payments(old.ext["payment_extracts"], old.ext["code_maps"], P.legacy_end)
    return paid.paid_development(
        case.paid_lines, case.manual, cases.benefit_classify(case.group), payments, old.legacy_claims()
    )


def benefit_movement_report(spark: SparkSession, base: str) -> DataFrame:
    """Benefits that are new, gone or changed since the earlier report date."""
    now = _case(spark, base)
    before = now.with_earlier_end(P.compared_end)
    return paid.benefit_movements(before.register_benefits(), now.register_benefits())


def register_double_entries(spark: SparkSession, base: str) -> DataFrame:
    """Claims that the register counts both as a legacy claim and as a case benefit."""
    return reports.register_double_entries(_register(spark, base))


def unlinked_claim_matches(spark: SparkSession, base: str) -> DataFrame:
    """Legacy claims and case benefits that the crosswalk leaves unlinked and that are evidently the same claim."""
    ext = _ext(spark, base)
    unlinked = matching.unlinked_claimants(ext["claimants"], ext["crosswalk"])
    return matching.with_mutual_best(stage_table(matching.similar_claims(unlinked)))


def decision_time_curve(spark: SparkSession, base: str) -> DataFrame:
    """Share of register claims still undecided after each number of days, per claim type."""
    return reports.decision_time_curve(_register(spark, base), P.case_end)


def payment_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Case-system payments far outside the usual range of their scheme and claim type."""
    job = _case(spark, base)
    return paid.payment_outliers(job.paid_lines, cases.benefit_classify(job.group), job.ext["case_parties"])


def regulator_return_check(spark: SparkSession, base: str) -> DataFrame:
    """Claims reported to the regulator that the register lacks or holds with other values, and those that agree."""
    return reports.regulator_return_check(_ext(spark, base)["feed_claims"], _register(spark, base))


def case_reports_build(spark: SparkSession, base: str) -> DataFrame:
    """The case job's benefit table, built from the case system's printed reports."""
    ext = _ext(spark, base)
    with jobs.new_results(spark, "case-reports") as out:
        return jobs.run_case_reports_job(ext, ext["case_report_lines"], P, out)


def exception_patterns(spark: SparkSession, base: str) -> DataFrame:
    """Exceptions that occur together on register claims more often than chance."""
    return patterns.exception_patterns(_register(spark, base))


def benefit_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Claims of each member joined into episodes when little time lies between them."""
    return patterns.benefit_episodes(_register(spark, base))


def claim_surges(spark: SparkSession, base: str) -> DataFrame:
    """Periods in which a cause of claim is unusually frequent."""
    return patterns.claim_surges(_register(spark, base))


def dependency_breaks(spark: SparkSession, base: str) -> DataFrame:
    """Register claims that break a pattern by which one column almost determines another."""
    return dependencies.dependency_breaks(_register(spark, base), ["bcid", "member_number", "legacy_claim_number_cv"])
