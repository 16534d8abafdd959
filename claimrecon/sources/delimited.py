"""Report CSV files with banner lines before the header and trailer records at the end.

Report extracts print a few banner lines above the header row and a few
trailer records (totals, a "generated ... as at d/m/yyyy" line) below the
data.  Spark's CSV reader can neither skip a fixed number of leading lines per
file nor drop trailing records, so the files are read as text, each line gets
its ordinal within its file, and the kept lines are parsed with ``from_csv``.

The per-file ordinal is computed without a per-file window: every line gets a
``monotonically_increasing_id`` (consecutive inside one input split, and
increasing across the splits of a file), a small per-split table of line
counts gives each split's offset within its file, and ordinal = offset +
position inside the split.  Files therefore stay splittable and no file is
funnelled through one task.  Quoted fields that span lines are not supported.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that the reports print for "no value".
NULL_TOKENS = ("", "NA")


@dataclass
class ReportFile:
    """Parsed body rows and raw trailer records of report files."""

    body: DataFrame
    trailer: DataFrame


def _with_ordinals(lines: DataFrame, ord_col: str) -> DataFrame:
    """Add ``ord_col``: the 0-based position of each line within its file."""
    split_stats = lines.groupBy("_file", "_split").agg(
        F.min("_id").alias("_split_min"), F.count(F.lit(1)).alias("_split_n")
    )
    earlier = Window.partitionBy("_file").orderBy("_split_min").rowsBetween(Window.unboundedPreceding, -1)
    per_file = Window.partitionBy("_file")
    offsets = split_stats.select(
        "_file",
        "_split",
        "_split_min",
        F.coalesce(F.sum("_split_n").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_split_n").over(per_file).alias("_file_n"),
    )
    out = lines.join(offsets, ["_file", "_split"])
    return out.withColumn(ord_col, F.col("_offset") + F.col("_id") - F.col("_split_min")).drop(
        "_offset", "_split_min"
    )


def read_report_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Sequence[str],
    skip_lines: int = 0,
    trailer_records: int = 0,
    header: bool = True,
    sep: str = ",",
) -> ReportFile:
    """Read report CSV files into string columns named ``columns``.

    ``skip_lines`` physical lines are dropped from the top of each file, then
    the header row (when ``header``).  ``trailer_records`` non-blank records
    are cut from the end of each file and returned as raw text in
    ``trailer``.  Fields are trimmed, and empty or ``NA`` fields become null.
    Body rows carry ``source_file`` and ``line_no`` (0-based line in the file).
    """
    raw = spark.read.text(list(paths) if not isinstance(paths, str) else paths)
    lines = raw.select(
        F.input_file_name().alias("_file"),
        F.spark_partition_id().alias("_split"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value"),
    )
    lines = _with_ordinals(lines, "line_no").drop("_file_n")
    first_data = skip_lines + (1 if header else 0)
    records = lines.where((F.col("line_no") >= first_data) & (F.trim("value") != ""))
    if trailer_records > 0:
        k = trailer_records
        # The k-th last record of each file: the last k line numbers of every
        # split, then of every file (both tables hold at most k values per row).
        per_split = records.groupBy("_file", "_split").agg(
            F.slice(F.sort_array(F.collect_list("line_no"), asc=False), 1, k).alias("_c")
        )
        cut = per_split.groupBy("_file").agg(
            F.element_at(F.slice(F.sort_array(F.flatten(F.collect_list("_c")), asc=False), 1, k), -1).alias("_cut")
        )
        records = records.join(cut, "_file", "left")
        is_trailer = F.col("line_no") >= F.col("_cut")
    else:
        is_trailer = F.lit(False)
    body = records.where(~is_trailer)
    trailer = records.where(is_trailer).select(
        F.col("_file").alias("source_file"), F.col("line_no"), F.col("value").alias("text")
    )
    ddl = ", ".join(f"`{c}` STRING" for c in columns)
    parsed = body.select(
        F.col("_file").alias("source_file"),
        "line_no",
        F.from_csv(F.col("value"), ddl, {"sep": sep, "quote": '"', "escape": '"'}).alias("_r"),
    )
    fields = []
    for c in columns:
        v = F.trim(F.col("_r").getField(c))
        fields.append(F.when(~v.isin(*NULL_TOKENS), v).alias(c))
    return ReportFile(body=parsed.select("source_file", "line_no", *fields), trailer=trailer)


def read_csv_table(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """A plain header CSV with a declared schema (no banner or trailer)."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .option("nullValue", "NA")
        .csv(list(paths) if not isinstance(paths, str) else paths)
    )
