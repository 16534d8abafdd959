"""Load the raw extracts as typed DataFrames.

Each extract is a Parquet dataset ``<base>/<name>.parquet``.  Columns are
checked against the declared schema: a missing column is an error, extra
columns are dropped and types are cast to the declared ones, so every job
sees the same shape whatever wrote the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrecon.sources.schemas import EXTRACT_SCHEMAS


class SchemaMismatch(ValueError):
    """An extract lacks a declared column."""


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared schema of extract ``name``."""
    schema = EXTRACT_SCHEMAS[name]
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"{name}: missing declared columns {missing}")
    cols = []
    for f in schema.fields:
        src = df.schema[f.name].dataType
        cols.append(F.col(f.name) if src == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_extract(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read extract ``name`` from folder ``base`` and conform it to its declared schema."""
    return conform(spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet"), name)


def empty_extract(spark: SparkSession, name: str) -> DataFrame:
    """A typed, empty extract (keeps downstream schemas intact when an input is absent)."""
    return spark.createDataFrame([], EXTRACT_SCHEMAS[name])


class Extracts:
    """The raw extracts of one run, read lazily from one folder.

    Each table is read once per ``Extracts`` object, so a job that uses a
    table in several places shares one logical scan.
    """

    def __init__(self, spark: SparkSession, base: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = dict(overrides or {})
        self.swapped = bool(overrides)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_extract(self.spark, self.base, name)
        return self._cache[name]

    def replace(self, name: str, df: DataFrame) -> "Extracts":
        """A copy of this set with one table swapped (used for what-if runs and tests)."""
        tables = dict(self._cache)
        tables[name] = conform(df, name)
        return Extracts(self.spark, self.base, tables)
