"""Bring a saved claim register up to date with a new delivery by reworking only what changed.

A snapshot keeps, for each row of a delivery, a hash of its content and the members,
cases and benefits that it belongs to.  Comparing two snapshots gives the rows that
changed.  What they touch is followed through the links between members, benefits and
cases, as a register row may depend on anything linked to it, and on nothing else.  The
register job then runs on those claims alone, and its rows replace their old ones.

A row delivered twice is taken to name the same member, case or benefit each time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrecon.params import MANUAL_SHEETS
from claimrecon.session import stage_table
from claimrecon.sources.tables import Extracts

#: Tables whose rows link members to benefits and benefits to cases.
LINKING_TABLES = ("benefits", "crosswalk")


def _node(kind: str, key: Column) -> Column:
    return F.concat(F.lit(kind + " "), key)


def _member(key: str = "member_number") -> Column:
    """Legacy claims without a member number belong together."""
    return _node("member", F.coalesce(F.trim(F.col(key).cast("string")).try_cast("bigint").cast("string"), F.lit("")))


def _crosswalk_member() -> Column:
    return _node("member", F.split("key1", ",", -1)[0])


def _nodes(table: str) -> list[Column]:
    """What a row of ``table`` belongs to; null where the row names none."""
    case, benefit = _node("case", F.col("case_number")), _node("benefit", F.col("benefit_claimed_id"))
    return {
        "open_claims": lambda: [_member()],
        "closed_claims": lambda: [_member()],
        "feed_claims": lambda: [_member()],
        "payment_extracts": lambda: [
            F.when(F.col("source") == "legacy", _member())
            .when(F.col("source").isin(*MANUAL_SHEETS), _node("benefit", F.col("reference")))
        ],
        "crosswalk": lambda: [_crosswalk_member(), _node("benefit", F.coalesce("new_bc", "key2_bc"))],
        "benefits": lambda: [F.when(F.col("case_number").isNotNull(), benefit), case],
        "case_parties": lambda: [case],
        "diagnoses": lambda: [case],
        "payment_lines": lambda: [benefit],
        "payments": lambda: [],
        "code_maps": lambda: [],
    }[table]()


REGISTER_TABLES = (
    "open_claims", "closed_claims", "feed_claims", "payment_extracts", "crosswalk", "benefits", "case_parties",
    "diagnoses", "payment_lines", "payments", "code_maps",
)


def delivery_snapshot(ext: Extracts) -> DataFrame:
    """One row per row of every table behind the register: its hash and what it belongs to."""
    parts = None
    for table in REGISTER_TABLES:
        rows = ext[table]
        payment = F.col("payment_name") if "payment_name" in rows.columns else F.lit(None).cast("string")
        nodes = F.array_compact(F.array(*_nodes(table))) if _nodes(table) else F.array().cast("array<string>")
        part = rows.select(
            F.lit(table).alias("table_name"), nodes.alias("nodes"), payment.alias("payment"), F.xxhash64(*rows.columns).alias("row_hash")
        )
        parts = part if parts is None else parts.unionByName(part)
    return parts


def _changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    both = before.withColumn("n", F.lit(-1)).unionByName(after.withColumn("n", F.lit(1)))
    return both.groupBy("table_name", "nodes", "payment", "row_hash").agg(F.sum("n").alias("n")).where("n <> 0")


def _linked(start: DataFrame, links: DataFrame) -> DataFrame:
    """Every node that can be reached from ``start`` (``node``) over ``links`` (``a, b``, both ways)."""
    known = newest = stage_table(start.distinct())
    while not newest.isEmpty():
        ahead = links.join(newest, links["a"] == newest["node"], "left_semi").select(F.col("b").alias("node")).distinct()
        newest = stage_table(ahead.join(known, "node", "left_anti"))
        known = known.unionByName(newest)
    return known


def touched_nodes(before: DataFrame, after: DataFrame) -> DataFrame | None:
    """Members, cases and benefits (``node``) whose register rows a new delivery may change.

    Returns None if that is all of them: if a lookup sheet or the report trailer changed.
    """
    changed = stage_table(_changed_rows(before, after))
    if not changed.where("table_name = 'code_maps' or (table_name = 'benefits' and size(nodes) = 0)").isEmpty():
        return None
    # A changed payment touches the benefits that it pays, but these don't touch each other.
    rows = before.unionByName(after)
    payments = changed.where("table_name = 'payments'").select("payment").distinct()
    paid = rows.where("table_name = 'payment_lines'").join(payments, "payment", "left_semi")
    start = changed.select("nodes").unionByName(paid.select("nodes")).select(F.explode("nodes").alias("node"))
    pairs = rows.where(F.col("table_name").isin(*LINKING_TABLES) & (F.size("nodes") == 2)).select(
        F.col("nodes")[0].alias("a"), F.col("nodes")[1].alias("b")
    )
    links = stage_table(pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    return _linked(start, links)


def _with_node(rows: DataFrame, node: Column, nodes: DataFrame, how: str = "left_semi") -> DataFrame:
    return rows.withColumn("_node", node).join(nodes.withColumnRenamed("node", "_node"), "_node", how).drop("_node")


def touched_extracts(ext: Extracts, nodes: DataFrame) -> Extracts:
    """The delivery with the rows of ``nodes`` only; lookups and the report trailer stay whole."""
    benefits = ext["benefits"]
    tables = {"benefits": _with_node(benefits, _nodes("benefits")[1], nodes).unionByName(benefits.where("case_number is null"))}
    for table in REGISTER_TABLES:
        if _nodes(table) and table != "benefits":
            tables[table] = _with_node(ext[table], _nodes(table)[0], nodes)
    return Extracts(ext.spark, ext.base, {t: ext[t] for t in REGISTER_TABLES} | tables)


def _register_node() -> Column:
    """Rows of legacy claims go by their member, those of the case system alone by their benefit."""
    case_only = F.col("member_number").isNull() & F.col("bcid").isNotNull()
    return F.when(case_only, _node("benefit", F.col("bcid"))).otherwise(_node("member", F.coalesce("member_number", F.lit(""))))


def register_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that ``after`` has more often than ``before`` (Added) or less often (Removed), and by how many copies."""
    columns = before.columns
    both = before.withColumn("_n", F.lit(-1)).unionByName(after.withColumn("_n", F.lit(1)))
    counted = both.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    change = F.when(F.col("_n") > 0, "Added").otherwise("Removed")
    return counted.select(change.alias("change"), F.abs("_n").alias("copies"), *columns)


@dataclass
class RegisterUpdate:
    """``kept`` and ``reworked`` make up the new register; ``replaced`` are the old rows of the reworked claims."""

    kept: DataFrame
    replaced: DataFrame
    reworked: DataFrame

    @property
    def register(self) -> DataFrame:
        return self.kept.unionByName(self.reworked)

    @property
    def changes(self) -> DataFrame:
        return register_changes(self.replaced, self.reworked)


def split_register(register: DataFrame, nodes: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Register rows that stay, and those of the claims to be reworked."""
    if nodes is None:
        return register.limit(0), register
    return _with_node(register, _register_node(), nodes, "left_anti"), _with_node(register, _register_node(), nodes)
