"""Stage tables in the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from claimrecon.session import work_folder


def stage_path(spark: SparkSession, name: str) -> str:
    """A new folder for ``name`` under the cluster's shared work folder."""
    return f"{work_folder(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This ends the lineage: after a lost executor later steps restart from the
    files, and each step's result is computed once however often it is read.
    """
    path = stage_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
