"""Batch jobs that write their results, and the resumable end-to-end run.

Each stage writes a Parquet table (replacing the previous run's) before the
next stage reads it back, which cuts the lineage between stages.  The
end-to-end run keeps its stage tables in one run folder under the session's
shared work folder; a stage whose last output is complete (``_SUCCESS``
present) is read instead of recomputed, so a run stopped by a lost driver
resumes from the last completed stage and no export is left out.
"""

from __future__ import annotations

import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrecon.params import RunParams
from claimrecon.plans import bind, cases, increment, ledger, legacy, quality, reports
from claimrecon.session import run_root, work_folder
from claimrecon.sources import printed, sinks
from claimrecon.sources.tables import Extracts


# What each stage of the full run writes last.
LAST_OUTPUTS = {
    "legacy": "exports/legacy_claims_csv",
    "case": "exports/case_benefits_csv",
    "register": "exports/register_csv",
    "quality": "exports/exception_counts_tsv",
}


def run_legacy_job(ext: Extracts, params: RunParams, out: str) -> DataFrame:
    """Legacy job: saves its cleaned inputs and the legacy claim table, exports it as CSV."""
    spark = ext.spark
    job = legacy.LegacyJob(ext, params)
    for name, df in (("closed_claims", job.closed), ("legacy_payments", job.payments),
                     ("open_claims", job.open), ("claim_history", job.history)):
        sinks.write_table(df, f"{out}/intermediate/{name}")
    claims = sinks.write_table(job.legacy_claims(), f"{out}/legacy_claims", spark)
    sinks.write_csv(claims, f"{out}/exports/legacy_claims_csv")
    return claims


def run_case_job(ext: Extracts, params: RunParams, out: str) -> DataFrame:
    """Case job: exception sets, roll-up audit, benefit table and its CSV export."""
    spark = ext.spark
    job = cases.CaseJob(ext, params)
    sinks.write_exception_sets(job.exception_sets(), f"{out}/exceptions/case")
    sinks.write_table(job.audit, f"{out}/audit/additional_rollup")
    sinks.write_table(job.run_date, f"{out}/case_run_date")
    benefits = sinks.write_table(job.benefits(), f"{out}/case_benefits", spark, shared_texts=True)
    sinks.write_csv(benefits, f"{out}/exports/case_benefits_csv")
    return benefits


def run_case_ledger_job(ext: Extracts, params: RunParams, out: str) -> DataFrame:
    """Ledger variant: ambiguous ledger claims, then the benefit table in the case job's place."""
    spark = ext.spark
    job = ledger.CaseLedgerJob(ext, params)
    sinks.write_table(job.ambiguous, f"{out}/exceptions/ambiguous_ledger_claims")
    sinks.write_table(job.case.run_date, f"{out}/case_run_date")
    benefits = sinks.write_table(job.benefits(), f"{out}/case_benefits", spark, shared_texts=True)
    sinks.write_csv(benefits, f"{out}/exports/case_benefits_csv")
    return benefits


def save_register_inputs(ext: Extracts, params: RunParams, out: str, use_ledger: bool = False) -> None:
    """Save the tables that the bind job reads, without the exports of the legacy and case jobs."""
    case = ledger.CaseLedgerJob(ext, params) if use_ledger else cases.CaseJob(ext, params)
    sinks.write_table(cases.report_run_date(ext["benefits"]), f"{out}/case_run_date")
    # The legacy and case chains share no step: build them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        pending = [
            pool.submit(lambda: sinks.write_table(legacy.LegacyJob(ext, params).legacy_claims(), f"{out}/legacy_claims")),
            pool.submit(lambda: sinks.write_table(case.register_benefits(), f"{out}/case_benefits")),
        ]
        for table in pending:
            table.result()


def run_bind_job(spark: SparkSession, ext: Extracts, out: str, params: RunParams) -> DataFrame:
    """Bind job: reads the saved legacy and case tables, writes and exports the register.

    The register is optionally restricted to ``params.scheme_scope`` and to
    recent or undecided claims (``params.recent_only``).
    """
    legacy_claims = spark.read.parquet(f"{out}/legacy_claims")
    benefits = spark.read.parquet(f"{out}/case_benefits")
    run_date = spark.read.parquet(f"{out}/case_run_date")
    job = bind.BindJob(legacy_claims, ext["crosswalk"], benefits, run_date, params.keep_rollup_labels_on_merge)
    register = job.register
    if params.scheme_scope:
        register = reports.scheme_scoped_register(register, params.scheme_scope)
    if params.recent_only:
        register = reports.recent_or_undecided_claims(register, params.case_end, params.recent_years)
    register = sinks.write_table(register, f"{out}/register", spark)
    sinks.write_csv(register, f"{out}/exports/register_csv")
    return register


def run_quality_job(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """Quality job: exception register (CSV) and the tab-separated frequency report."""
    register = spark.read.parquet(f"{out}/register")
    exceptions = sinks.write_table(quality.exception_register(register), f"{out}/exception_register", spark)
    sinks.write_csv(exceptions, f"{out}/exports/exception_register_csv")
    counts = sinks.write_table(quality.exception_frequency(exceptions), f"{out}/exception_counts", spark)
    sinks.write_csv(counts.coalesce(1).orderBy(F.col("number_of_cases").desc(), "exception"),
                    f"{out}/exports/exception_counts_tsv", sep="\t")
    return exceptions, counts


def load_reports(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Turn printed reports into one typed extract each, from which a run can start.

    Writes ``<extract>.parquet`` per report under ``out`` and returns the
    parsed records of all reports, see :func:`printed.report_records`.
    """
    records = sinks.write_table(printed.report_records(lines), f"{out}/records", spark)
    for report, layout in printed.LAYOUTS.items():
        sinks.write_table(printed.report_extract(records, report), f"{out}/{layout.extract}.parquet")
    return records


def load_case_reports(spark: SparkSession, lines: DataFrame, out: str) -> dict[str, DataFrame]:
    """Write one typed extract per printed report of the case system; returns the tables of the case job."""
    layouts = printed.CASE_LAYOUTS
    records = sinks.write_table(printed.report_records(lines, layouts), f"{out}/records", spark)
    tables = {
        report: sinks.write_table(printed.report_extract(records, report, layouts), f"{out}/extracts/{report}", spark)
        for report in layouts
    }
    parties = printed.case_parties(tables.pop("claimants"), tables.pop("policies"))
    return {layouts[report].extract: table for report, table in tables.items()} | {"case_parties": parties}


def run_case_reports_job(ext: Extracts, lines: DataFrame, params: RunParams, out: str) -> DataFrame:
    """Case job from printed reports; manual sheets and lookups come from ``ext``."""
    tables = load_case_reports(ext.spark, lines, out)
    sheets = {name: ext[name] for name in ("payment_extracts", "code_maps")}
    return run_case_job(Extracts(ext.spark, ext.base, sheets | tables), params, out)


def save_register(ext: Extracts, params: RunParams, out: str) -> DataFrame:
    """Save the register with a snapshot of the delivery behind it, from which ``update_register`` goes on."""
    sinks.write_table(increment.delivery_snapshot(ext), f"{out}/delivery_snapshot")
    save_register_inputs(ext, params, out)
    return run_bind_job(ext.spark, ext, out, params)


def update_register(saved: str, ext: Extracts, params: RunParams, out: str) -> DataFrame:
    """Write to ``out`` the register of the delivery ``ext``, reworking the one in ``saved`` where rows changed.

    The new folder can be updated in turn.  Returns the register rows added and removed.
    """
    spark = ext.spark
    snapshot = sinks.write_table(increment.delivery_snapshot(ext), f"{out}/delivery_snapshot", spark)
    nodes = increment.touched_nodes(spark.read.parquet(f"{saved}/delivery_snapshot"), snapshot)
    kept, replaced = increment.split_register(spark.read.parquet(f"{saved}/register"), nodes)
    touched = ext if nodes is None else increment.touched_extracts(ext, nodes)
    save_register_inputs(touched, params, f"{out}/touched")
    reworked = run_bind_job(spark, touched, f"{out}/touched", params)
    update = increment.RegisterUpdate(kept, replaced, reworked)
    register = sinks.write_table(update.register, f"{out}/register", spark)
    sinks.write_csv(register, f"{out}/exports/register_csv")
    return sinks.write_table(update.changes, f"{out}/register_changes", spark)


@dataclass
class FullRun:
    folder: str
    register: DataFrame
    exceptions: DataFrame
    counts: DataFrame


def new_results(spark: SparkSession, job: str) -> AbstractContextManager[str]:
    """A folder for the results of ``job``, which then replace those of its previous run."""
    return sinks.new_version(spark, f"{run_root(spark)}/results/{job}")


def latest_results(spark: SparkSession, job: str) -> str | None:
    """Where the newest complete results of ``job`` are."""
    return sinks.latest_version(spark, f"{run_root(spark)}/results/{job}")


def run_id(ext: Extracts, params: RunParams, use_ledger: bool = False) -> str:
    """Id of a run: the same for the same input files, parameters and payment source.

    Tables swapped in memory have no files to compare, so such a run is always new.
    """
    inputs = [uuid.uuid4().hex] if ext.swapped else sinks.file_stamps(ext.spark, ext.base)
    return hashlib.sha1("\n".join([*inputs, str(params), str(use_ledger)]).encode()).hexdigest()[:16]


def full_run(spark: SparkSession, ext: Extracts, params: RunParams, folder: str | None = None,
             use_ledger: bool = False) -> FullRun:
    """Raw extracts to register, exception register and counts, resuming completed stages."""
    out = folder or f"{run_root(spark)}/reconciliation/{run_id(ext, params, use_ledger)}"

    def done(stage: str) -> bool:
        return sinks.is_complete(spark, f"{out}/{LAST_OUTPUTS[stage]}")

    # The legacy and case stages are independent; run them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        pending = []
        if not done("legacy"):
            pending.append(pool.submit(run_legacy_job, ext, params, out))
        if not done("case"):
            case_job = run_case_ledger_job if use_ledger else run_case_job
            pending.append(pool.submit(case_job, ext, params, out))
        for stage in pending:
            stage.result()
    if not done("register"):
        run_bind_job(spark, ext, out, params)
    if not done("quality"):
        run_quality_job(spark, out)
    return FullRun(
        folder=out,
        register=spark.read.parquet(f"{out}/register"),
        exceptions=spark.read.parquet(f"{out}/exception_register"),
        counts=spark.read.parquet(f"{out}/exception_counts").orderBy(F.col("number_of_cases").desc(), "exception"),
    )


def export_register_csv(spark: SparkSession, register: DataFrame, folder: str | None = None) -> DataFrame:
    """Export the register and the exception register as CSV; returns the register export read back."""
    out = folder or f"{work_folder(spark)}/exports/{uuid.uuid4().hex}"
    sinks.write_csv(register, f"{out}/register_csv")
    sinks.write_csv(quality.exception_register(register), f"{out}/exception_register_csv")
    return spark.read.option("escape", '"').csv(f"{out}/register_csv", header=True)
