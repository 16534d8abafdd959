"""Judge urls by host and path rules.

A sort-merge range join.  Hosts are written backwards, label by label, so a
rule's host and all its subdomains are one interval of keys.  Urls and rules are
dealt into key ranges, a rule to each range that it reaches.  A sweep over a
sorted range keeps a stack of the nested rules that hold at the current host.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LABEL_END, SALT, LAST = "\x01", "\x00", "\U0010ffff"
SAMPLES_PER_RANGE = 20

#: Verdict, host and path of each rule.
SITE_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]

JUDGED = "id long, host string, path string, rule string, verdict string"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    parts = r"(?s)://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, upper, upper.lower()), path


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), LABEL_END), F.lit(LABEL_END))


def _ranges(bounds: np.ndarray):
    """Number the key range of ``low`` and of ``high`` in each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = [
                pa.array(np.searchsorted(bounds, np.array(batch[c].to_pylist(), object), side="right"), pa.int32())
                for c in ("low", "high")
            ]
            names = [n for n in batch.schema.names if n not in ("low", "high")]
            yield pa.record_batch([batch[n] for n in names] + ends, names=[*names, "first", "last"])

    return run


class _Level:
    """The rules of one host; their paths by length, longest first."""

    def __init__(self, key: str, host: str):
        self.key, self.host, self.verdicts, self.lengths = key, host, {}, []

    def add(self, path: str, verdict: str) -> None:
        self.verdicts[path] = max(verdict, self.verdicts.get(path, verdict))
        self.lengths = sorted({*self.lengths, len(path)}, reverse=True)

    def fit(self, path: str) -> str | None:
        return next((path[:n] for n in self.lengths if path[:n] in self.verdicts and n <= len(path)), None)


def _sweep(default: str):
    schema = pa.schema([("id", pa.int64())] + [(c, pa.string()) for c in ("host", "path", "rule", "verdict")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[_Level] = []
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                key = row["key"].partition(SALT)[0]
                while stack and not key.startswith(stack[-1].key):
                    stack.pop()
                if row["verdict"] is not None:
                    if not stack or stack[-1].key != key:
                        stack.append(_Level(key, row["host"]))
                    stack[-1].add(row["path"], row["verdict"])
                    continue
                fits = [(len(s.host) + len(p), len(s.host), s, p) for s in stack if (p := s.fit(row["path"])) is not None]
                rule, verdict = None, default
                if fits:
                    *_, level, path = max(fits, key=lambda f: f[:2])
                    rule, verdict = level.host + path, level.verdicts[path]
                out.append({"id": row["id"], "host": row["host"], "path": row["path"], "rule": rule, "verdict": verdict})
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    return run


def judge(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``id, host, path, rule, verdict`` for each row of ``urls`` (``id, url``).

    ``rules`` holds ``verdict`` (allow or block), ``host`` and ``path``.  A rule
    fits its host and every subdomain where the url's path starts with the
    rule's; the longest rule (host and path) wins, then the longer host.  If one
    rule comes with both verdicts, it blocks.  Urls that no rule fits, null urls
    and urls without a host get ``default`` and a null rule.  Rules with a null
    field or an empty host are ignored.  Repeated urls and ids return row by
    row, and other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    parts = urls.select(F.col("id").cast("long"), host.alias("host"), path.alias("path"))
    spread = F.hex(F.xxhash64("id", "path"))
    pages = parts.select("*", F.lit(None).cast("string").alias("verdict"), F.concat(_host_key(F.col("host")), F.lit(SALT), spread).alias("key"))
    given = rules.where("host <> '' and path is not null and verdict is not null").select(
        F.lit(None).cast("long").alias("id"), "host", "path", "verdict", _host_key(F.col("host")).alias("key")
    )

    ranges = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = pages.select("key").orderBy(F.xxhash64("key")).limit(ranges * SAMPLES_PER_RANGE).collect()
    bounds = np.array(sorted(r.key for r in sample)[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE], object)

    columns = "id long, host string, path string, verdict string, key string, first int, last int"
    numbered = (
        pages.withColumns({"low": F.col("key"), "high": F.col("key")})
        .unionByName(given.withColumns({"low": F.col("key"), "high": F.concat("key", F.lit(LAST))}))
        .mapInArrow(_ranges(bounds), columns)
    )
    dealt = numbered.select("id", "host", "path", "verdict", "key", F.explode(F.sequence("first", "last")).alias("range"))
    ordered = dealt.repartitionById(len(bounds) + 1, F.col("range")).sortWithinPartitions("key", F.col("verdict").isNull())
    return ordered.mapInArrow(_sweep(default), JUDGED)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, by the site rules."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select(F.col("page_id").alias("id"), "url")
    rules = spark.createDataFrame(SITE_RULES, "verdict string, host string, path string")
    return judge(pages, rules).withColumnRenamed("id", "page_id")
