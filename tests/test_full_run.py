"""The end-to-end run writes every stage and resumes from the last completed one."""

from __future__ import annotations

import os

import pytest

from claimrecon.params import DEFAULT
from claimrecon.plans import jobs
from claimrecon.sources import sinks
from claimrecon.sources.tables import Extracts


def test_run_resumes_after_a_stop(spark, sf_tiny, scratch_dir):
    ext = Extracts(spark, sf_tiny)
    complete = jobs.full_run(spark, ext, DEFAULT, folder=os.path.join(scratch_dir, "complete"))
    expected = sorted(tuple(r) for r in complete.counts.collect())
    assert expected

    stopped = os.path.join(scratch_dir, "stopped")
    jobs.run_legacy_job(ext, DEFAULT, stopped)
    assert sinks.is_complete(spark, f"{stopped}/legacy_claims")
    assert not sinks.is_complete(spark, f"{stopped}/register")
    resumed = jobs.full_run(spark, ext, DEFAULT, folder=stopped)
    assert sorted(tuple(r) for r in resumed.counts.collect()) == expected
    assert resumed.register.count() == complete.register.count()
    for stage in ("legacy_claims", "case_benefits", "register", "exception_register", "exception_counts"):
        assert sinks.is_complete(spark, f"{stopped}/{stage}")
    assert os.path.isdir(f"{stopped}/exports/exception_counts_tsv")


def test_every_export_exists_after_a_stop_at_any_export(spark, sf_tiny, scratch_dir, monkeypatch):
    ext, write_csv = Extracts(spark, sf_tiny), sinks.write_csv
    names = ("legacy_claims_csv", "case_benefits_csv", "register_csv", "exception_register_csv", "exception_counts_tsv")
    folder = os.path.join(scratch_dir, "often-stopped")
    # The first two exports belong to stages that run side by side.
    for stops in (names[:2], names[2:3], names[3:4], names[4:]):

        def stopping(df, path, stops=stops, **options):
            if os.path.basename(path) in stops:
                raise KeyboardInterrupt(path)
            write_csv(df, path, **options)

        monkeypatch.setattr(sinks, "write_csv", stopping)
        with pytest.raises(KeyboardInterrupt):
            jobs.full_run(spark, ext, DEFAULT, folder=folder)
    monkeypatch.setattr(sinks, "write_csv", write_csv)
    jobs.full_run(spark, ext, DEFAULT, folder=folder)
    assert all(sinks.is_complete(spark, f"{folder}/exports/{name}") for name in names)


def test_a_finished_run_replaces_the_one_before(spark, scratch_dir):
    place = os.path.join(scratch_dir, "place")
    assert sinks.latest_version(spark, place) is None
    with sinks.new_version(spark, place) as first:
        sinks.write_table(spark.range(1), first)
    with pytest.raises(ValueError), sinks.new_version(spark, place) as stopped:
        sinks.write_table(spark.range(2), stopped)
        raise ValueError
    assert spark.read.parquet(sinks.latest_version(spark, place)).count() == 1
    with sinks.new_version(spark, place) as second:
        sinks.write_table(spark.range(3), second)
    assert spark.read.parquet(sinks.latest_version(spark, place)).count() == 3


def test_run_options_scope_the_register(spark, sf_tiny, scratch_dir):
    from dataclasses import replace

    ext = Extracts(spark, sf_tiny)
    params = replace(DEFAULT, scheme_scope=("S-10000",), recent_only=True)
    run = jobs.full_run(spark, ext, params, folder=os.path.join(scratch_dir, "scoped"))
    rows = run.register.collect()
    assert rows
    assert {r.scheme_number for r in rows} == {"S-10000"}
    assert all((r.decision_date is not None and r.decision_date.isoformat() >= "2014-11-13")
               or r.outcome in ("Under Assessment", "Needs Investigation") for r in rows)


def test_changed_inputs_and_the_payment_source_make_a_new_run(spark, sf_tiny):
    ext = Extracts(spark, sf_tiny)
    first = jobs.run_id(ext, DEFAULT)
    assert first == jobs.run_id(Extracts(spark, sf_tiny), DEFAULT)
    assert first != jobs.run_id(ext, DEFAULT, use_ledger=True)
    swapped = ext.replace("crosswalk", ext["crosswalk"].limit(0))
    assert jobs.run_id(swapped, DEFAULT) != jobs.run_id(swapped, DEFAULT)


def test_runs_are_kept_where_a_later_session_finds_them(spark):
    from claimrecon.session import run_root

    assert run_root(spark) == spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")
