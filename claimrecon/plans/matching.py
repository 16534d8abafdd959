"""Propose links between legacy claims and case benefits that the crosswalk lacks.

Two names within two edits of each other share one of three pieces: two edits can
spoil two pieces at most.  So the pieces of case names are joined with the few places
where a legacy name could hold them, and only such pairs are compared in full.  People
whose birth date is unknown all share one date; the pieces keep them apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrecon.plans.bind import crosswalk_clean

NAME_EDITS = 2
EVENT_GAP_DAYS = 31
#: Events are dealt into spans of this many days; a pair's events lie in one span or in two neighbours.
SPAN_DAYS = 124


def unlinked_claimants(claimants: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Claimant records whose claim no crosswalk row with a benefit id names."""
    linked = crosswalk.select("key1", F.coalesce("new_bc", "key2_bc").alias("bcid")).where("bcid is not null")
    keys = linked.select(F.lit("legacy").alias("system"), F.col("key1").alias("claim_key")).unionByName(
        linked.select(F.lit("case").alias("system"), F.col("bcid").alias("claim_key"))
    )
    return claimants.join(keys.distinct(), ["system", "claim_key"], "left_anti")


def _piece(length: Column, number: int) -> tuple[Column, Column]:
    """Start (from 0) and length of one of the pieces of a name of ``length`` letters."""
    pieces = NAME_EDITS + 1
    start = F.floor(length * number / pieces)
    return start, F.floor(length * (number + 1) / pieces) - start


def _keys(*parts: Column) -> Column:
    return F.xxhash64("birth_date", "claim_type", *parts)


def _held_pieces() -> Column:
    """Keys of a name's own pieces."""
    length = F.length("name")
    keys = []
    for number in range(NAME_EDITS + 1):
        start, size = _piece(length, number)
        text = F.substring(F.col("name"), (start + 1).cast("int"), size.cast("int"))
        keys.append(_keys(F.col("span"), length, F.lit(number), text))
    return F.array(*keys)


def _sought_pieces() -> Column:
    """Keys of the pieces that names within reach could share with this one.

    Edits before a piece shift it, as do those after it by the difference in
    length; of three pieces, one is spared with so few edits on either side.
    """
    keys = []
    for more in range(-NAME_EDITS, NAME_EDITS + 1):
        length = F.length("name") - more
        for number in range(NAME_EDITS + 1):
            before, after = number, NAME_EDITS - number
            for shift in range(max(-before, more - after), min(before, more + after) + 1):
                start, size = _piece(length, number)
                text = F.substring(F.col("name"), (start + shift + 1).cast("int"), size.cast("int"))
                fits = (length >= 0) & (start + shift >= 0) & (start + shift + size <= F.length("name"))
                keys.append(F.when(fits, _keys(F.col("span"), length, F.lit(number), text)))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def similar_claims(claimants: DataFrame) -> DataFrame:
    """Pairs of a legacy and a case record of one person's same claim, with their distances.

    They have equal birth dates and claim types, events within 31 days and names
    within two edits.  Case, outer and repeated spaces of names don't matter.
    """
    known = claimants.dropna(subset=["full_name", "birth_date", "claim_type", "event_date"])
    name = F.trim(F.regexp_replace(F.lower("full_name"), " +", " "))
    columns = ["row_no", "claim_key", "name", "birth_date", "claim_type", "event_date"]
    named = known.withColumn("name", name).select("system", *columns)

    def span(days: int) -> Column:
        return F.floor((F.unix_date("event_date") + days) / SPAN_DAYS)

    case = named.where("system = 'case'").withColumn("span", span(0)).withColumn("key", F.explode(_held_pieces()))
    legacy = (
        named.where("system = 'legacy'")
        .withColumn("span", F.explode(F.sequence(span(-EVENT_GAP_DAYS), span(EVENT_GAP_DAYS))))
        .withColumn("key", F.explode(_sought_pieces()))
    )
    l, c = legacy.alias("l"), case.alias("c")
    distance = F.levenshtein(F.col("l.name"), F.col("c.name"), NAME_EDITS)
    gap = F.abs(F.datediff("l.event_date", "c.event_date"))
    same = (
        (F.col("l.key") == F.col("c.key"))
        & (F.col("l.birth_date") == F.col("c.birth_date"))
        & (F.col("l.claim_type") == F.col("c.claim_type"))
        & (gap <= EVENT_GAP_DAYS)
        & (distance >= 0)
    )
    # A pair may share several pieces.
    return l.join(c, same).select(
        F.col("l.row_no").alias("legacy_row_no"),
        F.col("c.row_no").alias("case_row_no"),
        F.col("l.claim_key").alias("key1"),
        F.col("c.claim_key").alias("benefit_claimed_id"),
        distance.alias("name_distance"),
        gap.alias("event_gap_days"),
    ).distinct()


def with_mutual_best(pairs: DataFrame) -> DataFrame:
    """Mark the pairs that are the one best match of both their records, by name and then by date."""
    out = pairs
    for record in ("legacy_row_no", "case_row_no"):
        alike = pairs.groupBy(F.col(record).alias("_r"), "name_distance", "event_gap_days").agg(F.count("*").alias("_n"))
        best = alike.groupBy("_r").agg(F.min(F.struct("name_distance", "event_gap_days", "_n")).alias(f"_{record}"))
        out = out.join(best, out[record] == best["_r"]).drop("_r")
    own = F.struct("name_distance", "event_gap_days", F.lit(1).cast("long").alias("_n"))
    best_of_both = (F.col("_legacy_row_no") == own) & (F.col("_case_row_no") == own)
    return out.withColumn("mutual_best", best_of_both).drop("_legacy_row_no", "_case_row_no")


def crosswalk_proposals(pairs: DataFrame) -> DataFrame:
    """Mutual best matches in the form of ``crosswalk_clean``, to be reviewed and added to the crosswalk."""
    rows = pairs.where("mutual_best").select(
        F.col("legacy_row_no").alias("row_no"), "key1", F.lit(None).cast("string").alias("key2_bc"),
        F.col("benefit_claimed_id").alias("new_bc"),
    )
    return crosswalk_clean(rows)
