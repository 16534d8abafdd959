"""Patterns in the claim register: exceptions that go together, periods of illness, and surges of a cause of claim."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimrecon.functions.text import never_null
from claimrecon.operators.relational import one_row_constant, zero_if_null
from claimrecon.plans.quality import benefit_period, rule_catalogue
from claimrecon.session import stage_table

#: A pattern of exceptions occurs on at least this share of all claims.
PATTERN_SHARE = 0.001
#: It occurs at least this many times as often as chance would have it.
PATTERN_LIFT = 1.2
#: Findings that chance would bring about with a greater probability than this are left out.
CHANCE = 0.01
#: Claims of one member belong together if no more days than this lie between them.
EPISODE_GAP_DAYS = 90
#: The longest surge, in months.
SURGE_MONTHS = 12


def _surprise(found: Column, trials: Column, share: Column) -> Column:
    """How little ``found`` of ``trials`` fits an expected ``share``: chance does this with probability exp(-x) at most.

    This is Chernoff's bound for the binomial distribution, so it also holds for small counts.
    """

    def part(count: Column, expected: Column) -> Column:
        return F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)

    more = part(found, trials * share) + part(trials - found, trials * (1 - share))
    return F.when(found > trials * share, more).otherwise(0.0)


def _frequent_sets(combinations: DataFrame, bits: list[int], least: float) -> DataFrame:
    """Every set of exceptions on at least ``least`` claims, with its number of claims.

    Sets grow by one exception at a time, in the order of the rules.  A set is
    only widened if it is frequent itself, as a wider one can't occur more often.
    """
    grown = combinations.withColumn("pattern", F.lit(0).cast("long"))
    levels = []
    for _ in bits:
        further = F.filter(
            F.array(*[F.lit(b).cast("long") for b in bits]),
            lambda b: (b > F.col("pattern")) & (F.col("combination").bitwiseAND(b) != 0),
        )
        wider = grown.withColumn("bit", F.explode(further)).select(
            "combination", "claims", (F.col("pattern") + F.col("bit")).alias("pattern")
        )
        frequent = stage_table(wider.groupBy("pattern").agg(F.sum("claims").alias("claims")).where(F.col("claims") >= least))
        if frequent.isEmpty():
            break
        levels.append(frequent)
        grown = stage_table(wider.join(frequent, "pattern", "left_semi"))
    return reduce(DataFrame.unionByName, levels) if levels else combinations.select(F.col("combination").alias("pattern"), "claims").limit(0)


def exception_patterns(register: DataFrame) -> DataFrame:
    """Exceptions of the claims profile that occur together more often than chance, to find common causes.

    Chance is judged for each exception of a set against the rest of it, and the
    likeliest of these explanations counts.  So a pair that goes together doesn't
    make a pattern of every third exception beside it.  Claims are first counted by
    their combination of exceptions; the search works on those few counts.
    """
    rules = [r for r in rule_catalogue(register.columns) if r.claims is not None]
    label_of = {1 << i: r.label for i, r in enumerate(rules)}
    fired = [F.when(never_null(r.claims), F.lit(1 << i)).otherwise(0).cast("long") for i, r in enumerate(rules)]
    combinations = stage_table(
        benefit_period(register)
        .select(reduce(Column.bitwiseOR, fired).alias("combination"))
        .groupBy("combination")
        .agg(F.count("*").alias("claims"))
    )
    total = combinations.agg(F.sum("claims")).first()[0] or 0
    sets = _frequent_sets(combinations, list(label_of), total * PATTERN_SHARE)
    members = F.filter(
        F.array(*[F.struct(F.lit(b).cast("long").alias("bit"), F.lit(label).alias("label")) for b, label in label_of.items()]),
        lambda m: F.col("pattern").bitwiseAND(m["bit"]) != 0,
    )
    named = sets.withColumn("members", members)
    split = named.where(F.size("members") > 1).select("*", F.explode("members.bit").alias("one"))
    one = sets.select(F.col("pattern").alias("one"), F.col("claims").alias("_one"))
    rest = sets.select(F.col("pattern").alias("_rest"), F.col("claims").alias("_others"))
    judged = (
        split.join(one, "one")
        .join(rest, F.col("pattern") - F.col("one") == F.col("_rest"))
        .groupBy("pattern", "claims", "members")
        .agg(F.max(F.col("_one") * F.col("_others") / F.lit(float(total))).alias("expected_claims"))
    )
    tested = judged.agg(F.count("*").alias("_tested"))
    doubt = F.col("_tested") * F.exp(-_surprise(F.col("claims"), F.lit(total), F.col("expected_claims") / F.lit(float(total))))
    lift = F.col("claims") / F.col("expected_claims")
    return one_row_constant(judged, tested).where((lift >= PATTERN_LIFT) & (doubt <= CHANCE)).select(
        F.array_join("members.label", " - ").alias("exceptions"), F.size("members").alias("size"), "claims",
        "expected_claims", lift.alias("lift"),
    )


def benefit_episodes(register: DataFrame) -> DataFrame:
    """Each member's claims joined into episodes, to see repeated periods of illness.

    A claim lasts from its event to its last payment.  Claims with at most
    ``EPISODE_GAP_DAYS`` days between them share an episode.  Claims without a
    member or an event date can't be placed and are left out.  Claims are summed per
    member and day first, so a number that many claims carry stays small.
    """
    member = F.trim(F.coalesce("member_number", "legacy_claim_number_cv"))
    claims = register.select(
        F.when(member != "", member).alias("member_number"), F.col("date_of_event").alias("day"),
        F.greatest("date_of_event", "last_payment_date").alias("until"), "amount_paid",
    ).dropna(subset=["member_number", "day"])
    daily = claims.groupBy("member_number", "day").agg(
        F.max("until").alias("until"), F.count("*").alias("claims"), F.sum(zero_if_null("amount_paid")).alias("paid")
    )
    reach = F.concat(F.datediff("until", "day") + EPISODE_GAP_DAYS, F.lit(" days"))
    episodes = daily.groupBy("member_number", F.session_window(F.col("day").cast("timestamp_ntz"), reach)).agg(
        F.min("day").alias("first_day"), F.max("until").alias("last_day"), F.sum("claims").alias("claims"),
        F.sum("paid").cast("decimal(38,2)").alias("amount_paid"),
    )
    in_order = Window.partitionBy("member_number").orderBy("first_day")
    return episodes.select(
        "member_number", F.row_number().over(in_order).alias("episode"), "first_day", "last_day", "claims", "amount_paid",
        F.datediff("first_day", F.lag("last_day").over(in_order)).alias("days_since_last"),
    )


def claim_surges(register: DataFrame) -> DataFrame:
    """Periods of up to a year in which a cause of claim is unusually frequent, to warn claims managers.

    Every period that starts and ends in a month with such a claim is compared with
    the share of all claims that fell into it, so a busy year alone is no surge.  One
    person's benefits for one cause in one month count as one claim.
    ``chance`` bounds the probability that any period looks like this by accident.  Of
    periods that start within a year of each other, only the most telling is listed.
    """
    month = F.year("date_of_event") * 12 + F.month("date_of_event") - 1
    named = F.when(F.col("name").isNotNull() & F.col("date_of_birth").isNotNull(), F.concat("name", F.lit(" "), "date_of_birth"))
    person = F.coalesce(F.trim(F.coalesce("member_number", "legacy_claim_number_cv")), named, "bcid")
    known = register.select(F.col("claim_cause").alias("cause"), month.alias("month"), person.alias("person"))
    people = known.where("cause <> '' and month is not null").distinct()
    counts = stage_table(people.groupBy("cause", "month").agg(F.count("*").alias("claims")))
    # One row per calendar month, however many claims there are.
    so_far = Window.partitionBy(F.lit(0)).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    every = counts.groupBy("month").agg(F.sum("claims").alias("_all")).withColumn("all_to", F.sum("_all").over(so_far))
    of_cause = Window.partitionBy("cause")
    running = counts.join(every, "month").select(
        "cause", "month", "claims", "_all", "all_to",
        F.sum("claims").over(of_cause.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)).alias("to"),
        F.sum("claims").over(of_cause).alias("total"),
    )
    ahead = of_cause.orderBy("month").rangeBetween(0, SURGE_MONTHS - 1)
    ends = F.collect_list(F.struct(F.col("month").alias("last"), F.col("to").alias("last_to"), F.col("all_to").alias("last_all"))).over(ahead)
    everything = every.agg(F.sum("_all").alias("_everything"))
    periods = one_row_constant(running.withColumn("_end", ends).select("*", F.inline("_end")), everything)
    share = (F.col("last_all") - F.col("all_to") + F.col("_all")) / F.col("_everything")
    found = F.col("last_to") - F.col("to") + F.col("claims")
    scored = stage_table(
        periods.select("cause", "month", "last", found.alias("found"), "total", share.alias("share")).withColumn(
            "surprise", F.when(F.col("share") < 1, _surprise(F.col("found"), F.col("total"), F.col("share"))).otherwise(0.0)
        )
    )
    # The most telling period from each first month, then the most telling of those near it; the earlier of equals.
    telling = F.struct("surprise", (-F.col("month")).alias("_m"), (-F.col("last")).alias("_l"))
    best = scored.groupBy("cause", "month").agg(F.max(telling).alias("telling"), F.max_by(F.struct("last", "found", "total", "share"), telling).alias("_p"))
    near = of_cause.orderBy("month").rangeBetween(1 - SURGE_MONTHS, SURGE_MONTHS - 1)
    chosen = best.withColumn("_best", F.max("telling").over(near)).where("telling = _best")
    chance = F.col("_tested") * F.exp(-F.col("telling.surprise"))

    def first_of(m: Column) -> Column:
        return F.make_date(F.floor(m / 12).cast("int"), (m % 12 + 1).cast("int"), F.lit(1))

    return one_row_constant(chosen, scored.agg(F.count("*").alias("_tested"))).where(chance <= CHANCE).select(
        "cause", first_of(F.col("month")).alias("first_month"), first_of(F.col("_p.last")).alias("last_month"),
        F.col("_p.found").alias("claims"), (F.col("_p.total") * F.col("_p.share")).alias("expected_claims"), chance.alias("chance"),
    )
