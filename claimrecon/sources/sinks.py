"""Writers: typed stage tables, CSV exports and exception sets."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


VERSION_MARKER = "_COMPLETE"

# Up to this size, a file of a table with long shared texts keeps each different text once.
SHARED_TEXT_BYTES = 32 << 20


def write_table(df: DataFrame, path: str, spark: SparkSession | None = None, shared_texts: bool = False) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it); with ``spark``, return the table read back.

    Reading the written table back ends the lineage: later stages start from
    the files instead of recomputing the plan.  ``shared_texts`` is for tables where
    many rows hold the same long text, such as the case numbers of their group.
    """
    options = {"parquet.dictionary.page.size": SHARED_TEXT_BYTES} if shared_texts else {}
    df.write.mode("overwrite").options(**options).parquet(path)
    return spark.read.parquet(path) if spark is not None else df


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """CSV with a header, blank nulls and ISO dates, replacing the previous export.

    Quotes inside fields are doubled, as spreadsheet programs expect.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .option("sep", sep)
        .csv(path)
    )


def write_exception_sets(sets: DataFrame, path: str, column: str = "exception") -> DataFrame:
    """One folder per non-empty exception set; the previous run's sets are replaced.

    Overwriting the whole partitioned table removes sets that are empty this
    run, so no stale set survives; a set with no rows gets no folder.  Returns
    the saved sets.
    """
    sets.write.mode("overwrite").partitionBy(column).parquet(path)
    return sets.sparkSession.read.schema(sets.schema).parquet(path).select(*sets.columns)


def _file_system(spark: SparkSession, folder: str) -> tuple:
    """A path and its file system, whatever store it is in."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


@contextmanager
def new_version(spark: SparkSession, place: str) -> Iterator[str]:
    """A new folder under ``place``, which replaces the version before it once all is written.

    A stopped run leaves the previous version in force, and whoever still reads
    an earlier version keeps its files.
    """
    folder = f"{place}/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    yield folder
    marker, files = _file_system(spark, f"{folder}/{VERSION_MARKER}")
    files.create(marker).close()


def latest_version(spark: SparkSession, place: str) -> str | None:
    """The newest complete version under ``place``, None if there is none."""
    path, files = _file_system(spark, place)
    found = sorted((str(s.getPath()) for s in files.listStatus(path)), reverse=True) if files.exists(path) else []
    return next((f for f in found if files.exists(_file_system(spark, f"{f}/{VERSION_MARKER}")[0])), None)


def file_stamps(spark: SparkSession, folder: str) -> list[str]:
    """Path, size and time of every file under ``folder``, in order."""
    path, file_system = _file_system(spark, folder)
    files = file_system.listFiles(path, True)
    stamps = []
    while files.hasNext():
        f = files.next()
        stamps.append(f"{f.getPath()}|{f.getLen()}|{f.getModificationTime()}")
    return sorted(stamps)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table at ``path`` was written completely (its ``_SUCCESS`` marker exists)."""
    marker, files = _file_system(spark, f"{path}/_SUCCESS")
    return bool(files.exists(marker))
