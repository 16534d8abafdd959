"""Format preference pairs for training: one prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit("\n"))


def _completion(turns: Column, shared: Column, trained_role: str) -> Column:
    own = F.filter(turns, lambda _, i: i >= shared)
    return F.transform(
        own, lambda t: F.struct(_rendered(t).alias("text"), (t["role"] == trained_role).alias("trained"))
    )


def preference_pairs(turns: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """``pair_id, n_shared, prompt, chosen, rejected`` for each pair of conversations.

    ``turns`` holds ``pair_id, chosen`` (boolean), ``turn, role, text``.  The
    longest run of first turns that both conversations share is rendered once,
    as ``prompt``.  The rest of each is a list of rendered turns, of which only
    those of ``trained_role`` are ``trained``; the mask covers the others.

    Null roles and texts count as empty.  Turns go by number, then role and
    text; a turn delivered twice counts once.  If one side is missing, nothing
    is shared and its completion is empty; if both are alike, both completions
    are.  Rows without ``pair_id``, ``chosen`` or ``turn`` are left out, and
    other columns are ignored.
    """
    known = turns.where("pair_id is not null and chosen is not null and turn is not null")
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def side(chosen: bool) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("chosen") == chosen, turn)))

    both = known.groupBy("pair_id").agg(side(True).alias("yes"), side(False).alias("no"))
    alike = F.zip_with(
        "yes", "no", lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False))
    )
    first_difference = F.array_position(alike, False)
    counted = both.withColumn(
        "n_shared", F.when(first_difference > 0, first_difference - 1).otherwise(F.size("yes")).cast("int")
    )
    shared = F.filter("yes", lambda _, i: i < F.col("n_shared"))
    return counted.select(
        "pair_id",
        "n_shared",
        F.array_join(F.transform(shared, _rendered), "").alias("prompt"),
        _completion(F.col("yes"), F.col("n_shared"), trained_role).alias("chosen"),
        _completion(F.col("no"), F.col("n_shared"), trained_role).alias("rejected"),
    )
