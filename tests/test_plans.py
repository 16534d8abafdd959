"""Plan shape and partitioning invariants of the registered steps."""

from __future__ import annotations

import re

import pytest

from claimrecon import queries as q
from claimrecon.operators.relational import spread_nulls
from claimrecon.plans import cases, legacy
from claimrecon.session import stage_table
from helpers import rows_of_spark

FORBIDDEN = ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "MapInPandas")


@pytest.mark.parametrize("name", ["case_payment_totals", "case_benefits_build", "legacy_claims_build",
                                  "claim_register_build", "exception_register_build", "date_parse_failures",
                                  "scheme_claim_summary"])
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, sf_tiny, name):
    plan = getattr(q, name)(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"
    # Every window is partitioned (no single-partition window over a whole table).
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\]", plan):
        assert spec.strip(), f"{name} has an unpartitioned window"
    # The only nested-loop join is the one-row run-date constant.
    assert plan.count("BroadcastNestedLoopJoin") <= 1


def test_plans_of_saved_stages(spark, sf_tiny, monkeypatch):
    """A saved stage hides its steps from later plans, so each is looked at before it is saved."""
    plans = []

    def recorded(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage_table(df)

    for module in (q, cases, legacy):
        monkeypatch.setattr(module, "stage_table", recorded)
    q.scheme_claim_summary(spark, sf_tiny)
    assert len(plans) == 4
    assert any("payment_lines.parquet" in plan for plan in plans)
    for plan in plans:
        assert not [op for op in FORBIDDEN if op in plan]
        assert all(spec.strip() for spec in re.findall(r"Window \[.*?\], \[(.*?)\]", plan))


def test_null_keys_are_dealt_over_tasks_and_match_nothing(spark):
    rows = spark.createDataFrame([(f"b{i}", None if i else "k") for i in range(200)], "id string, key string")
    lookup = spark.createDataFrame([("k", 1), (None, 2), ("", 3)], "name string, value int")
    keyed = rows.withColumn("spread", spread_nulls("key", "id"))
    assert keyed.select("spread").distinct().count() == 200
    joined = keyed.join(lookup, keyed["spread"] == lookup["name"], "left")
    assert [(r.id, r.value) for r in joined.where("value is not null").collect()] == [("b0", 1)]
    assert joined.count() == 200


def test_results_do_not_depend_on_shuffle_partitions(spark, sf_tiny):
    results = []
    for partitions in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            results.append(rows_of_spark(q.case_benefits_build(spark, sf_tiny)))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert results[0] == results[1]
    assert results[0]


def test_empty_extract_keeps_the_register_schema(spark, sf_tiny):
    from claimrecon.params import DEFAULT
    from claimrecon.plans import bind
    from claimrecon.sources.tables import Extracts, empty_extract

    ext = Extracts(spark, sf_tiny)
    empty = ext.replace("closed_claims", empty_extract(spark, "closed_claims")).replace(
        "open_claims", empty_extract(spark, "open_claims"))
    case = cases.CaseJob(empty, DEFAULT)
    legacy_claims = legacy.LegacyJob(empty, DEFAULT).legacy_claims()
    assert legacy_claims.count() == 0
    register = bind.BindJob(legacy_claims, empty["crosswalk"], case.benefits(), case.run_date).register
    full = q.claim_register_build(spark, sf_tiny)
    assert register.schema == full.schema
    assert register.count() == case.benefits().count()


def test_case_job_reads_raw_benefits_for_one_table_only(spark, sf_tiny, monkeypatch):
    """Group facts come from the saved benefits, so no other saved stage scans the raw extract again."""
    scans = []

    def recorded(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        scans.append(len(re.findall(r"FileScan parquet \[[^\n]*benefits\.parquet", plan)))
        return stage_table(df)

    monkeypatch.setattr(cases, "stage_table", recorded)
    q._case(spark, sf_tiny).benefits()
    # The first table reads benefits for itself and for the dates of payments; the last one for the run date.
    assert scans == [2, 0, 1]
