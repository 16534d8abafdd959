"""Quality profiles over a Structured Streaming source of register rows.

Register rows arriving as files (for example, claims re-registered during the
day) are labelled with both rule profiles as they arrive.  The rules are
row-local, so the stream needs no state or watermark; each micro-batch is a
plain projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimrecon.plans import quality


def register_stream(spark: SparkSession, folder: str, schema) -> DataFrame:
    """A stream of register rows from Parquet files dropped into ``folder``."""
    return spark.readStream.schema(schema).parquet(folder)


def label_stream(register_rows: DataFrame) -> DataFrame:
    """The exception register for each arriving row (same columns as the batch job)."""
    return quality.exception_register(register_rows)


def start_labelling(
    spark: SparkSession, source: str, schema, sink: str, checkpoint: str, once: bool = False
) -> StreamingQuery:
    """Label register rows from ``source`` into Parquet at ``sink``; progress lives in ``checkpoint``."""
    writer = (
        label_stream(register_stream(spark, source, schema))
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()
