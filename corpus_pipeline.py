"""Turn raw documents into training tokens, in stages that each write a table.

Toxic documents and near-duplicates go, repeated passages are cut, the sources
are mixed to their target weights, and the texts are encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrecon.llm.bpe import default_tokenizer, encode
from claimrecon.llm.jaccard_join import near_duplicates
from claimrecon.llm.mixing import ROW_KEY, mix, with_row_key
from claimrecon.llm.repeated_passages import without_repeats
from claimrecon.llm.staging import stage
from claimrecon.llm.toxicity import TOXIC_SCORE, fit, score


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is not toxic, by a model of all labels.

    Null and empty texts are not toxic, and rows stay as often as they come.
    """
    model = fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    # The score depends on the text alone, so its hash names it, also where a document has no id.
    text_key = F.xxhash64("text")
    toxic = score(docs.select(text_key.alias("doc_id"), "text"), model).where(F.col("score") >= TOXIC_SCORE)
    keys = toxic.select(F.col("doc_id").alias("_text_key")).distinct()
    return docs.join(keys, text_key == F.col("_text_key"), "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Different texts of one id are judged separately.  Of rows with one id and
    text one stays.  Documents without words or without an id are no duplicates.
    """
    others = near_duplicates(docs).where("doc_id <> component_id").select("doc_id", "text_key").distinct()
    kept = docs.withColumn("text_key", F.xxhash64("text")).join(others, ["doc_id", "text_key"], "left_anti")
    return kept.select(docs.columns).dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; documents that had nothing else go.

    Rows delivered twice stay twice, and documents without an id stay as they are.
    """
    rest = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = without_repeats(docs, carry=rest).where("n_words = 0 or n_removed < n_words")
    nameless = docs.where("doc_id is null").select(docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns).unionByName(nameless)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, each row twice at most; those without an id once."""
    named = with_row_key(docs.where("doc_id is not null"))
    copies = mix(docs.where("doc_id is not null")).select(*ROW_KEY, "copies")
    taken = named.join(copies, list(ROW_KEY)).select(*docs.columns, F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
    return taken.select(docs.columns).unionByName(docs.where("doc_id is null"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, row by row; null and empty texts have none."""
    return encode(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
