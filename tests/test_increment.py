"""An updated register equals a full run over the new delivery."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from claimrecon.params import DEFAULT
from claimrecon.plans import increment, jobs
from claimrecon.sources.tables import Extracts
from helpers import rows_of_spark


def _full(ext, folder):
    jobs.save_register_inputs(ext, DEFAULT, folder)
    return jobs.run_bind_job(ext.spark, ext, folder, DEFAULT)


def _changed(ext):
    """The delivery with changed, missing and new rows in most tables."""
    some = F.pmod(F.xxhash64("row_no"), F.lit(40)) == 0
    ext = ext.replace("benefits", ext["benefits"].withColumn("benefit_amount", F.when(some, F.lit(77)).otherwise(F.col("benefit_amount"))))
    ext = ext.replace("payments", ext["payments"].withColumn("status", F.when(some, F.lit("Draft")).otherwise(F.col("status"))))
    for table in ("payment_lines", "diagnoses", "crosswalk", "closed_claims", "feed_claims", "payment_extracts"):
        ext = ext.replace(table, ext[table].where(~some))
    first = ext["open_claims"].where(some)
    return ext.replace("open_claims", ext["open_claims"].unionByName(first.withColumns({
        "member_number": F.col("member_number") + 7_000_000, "row_no": F.col("row_no") + 7_000_000})))


def test_updated_register_equals_a_full_run(spark, sf_tiny, scratch_dir):
    before = Extracts(spark, sf_tiny)
    after = _changed(before)
    old = jobs.save_register(before, DEFAULT, os.path.join(scratch_dir, "old"))
    changes = jobs.update_register(os.path.join(scratch_dir, "old"), after, DEFAULT, os.path.join(scratch_dir, "new"))
    full = rows_of_spark(_full(after, os.path.join(scratch_dir, "full")))
    assert rows_of_spark(spark.read.parquet(os.path.join(scratch_dir, "new", "register"))) == full
    gained = Counter(full)
    gained.subtract(rows_of_spark(old))
    expected = Counter({("Added" if n > 0 else "Removed", abs(n), *row): 1 for row, n in gained.items() if n})
    assert Counter(rows_of_spark(changes)) == expected and expected
    touched = spark.read.parquet(os.path.join(scratch_dir, "new", "touched", "register")).count()
    assert 0 < touched < len(full)

    again = jobs.update_register(os.path.join(scratch_dir, "new"), after, DEFAULT, os.path.join(scratch_dir, "same"))
    assert again.count() == 0
    assert spark.read.parquet(os.path.join(scratch_dir, "same", "touched", "register")).count() == 0


def test_changed_lookups_rework_everything(spark, sf_tiny):
    ext = Extracts(spark, sf_tiny)
    snapshot = increment.delivery_snapshot(ext)
    maps = ext.replace("code_maps", ext["code_maps"].where("row_no > 1"))
    assert increment.touched_nodes(snapshot, increment.delivery_snapshot(maps)) is None
    trailer = ext.replace("benefits", ext["benefits"].where("case_number is not null"))
    assert increment.touched_nodes(snapshot, increment.delivery_snapshot(trailer)) is None
