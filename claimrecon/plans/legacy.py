"""Legacy job: merge open, closed and historical legacy claims with payments and override feeds.

A legacy claim is keyed by (member number, claim type); null parts of the key
match each other throughout, as the legacy reports treat them.  Order:

1. ``closed_claims_clean``, ``legacy_payment_totals``, ``open_claims_clean``, ``history_claims_clean``
2. ``open_with_missing_history`` and ``open_closed_merge`` (field-level source priority)
3. ``history_backfill`` and ``legacy_outcome_classify``
4. ``apply_feed_override`` for the database, submission and return feeds, in that order
5. ``legacy_open_closed_status``
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrecon.functions.dates import parse_date, sql_parse_date
from claimrecon.functions.text import FEED_STATUS_RULES, RETURN_TYPE_SUFFIXES, first_match, na_text, never_null
from claimrecon.operators.relational import (
    key_stats,
    keys_occurring_once,
    join_key_stats,
    null_safe_lookup,
    once_per_row,
    pick_per_key,
    strict_max,
    strict_min,
    strict_sum,
)
from claimrecon.params import PLACEHOLDER_NAMES, RunParams
from claimrecon.session import stage_table
from claimrecon.sources.tables import Extracts

KEY = ["member_number", "claim_type"]
MONEY = "decimal(18,2)"
SUM_INSURED = "decimal(22,6)"

OPEN_DATE_COLUMNS = (
    "date_of_birth", "date_joined_fund", "date_incurred", "end_of_benefit_period",
    "expected_closure_date", "date_notified", "report_run_date",
)
CLOSED_DATE_COLUMNS = ("date_of_birth", "date_of_claim", "date_notified", "decision_date", "finalised_date")

OPEN_COLUMNS = (
    "row_no", "member_number", "claim_type", "scheme_number", "scheme_name", "first_name", "last_name",
    "date_of_birth", "gender", "date_joined_fund", "occupation_class", "hazardous_occupation",
    "date_incurred", "waiting_period", "gsc_benefit_period", "end_of_benefit_period",
    "expected_closure_date", "sum_insured", "source_of_claim", "date_notified", "indexation",
    "possibly_reopened", "report_run_date", "open_flag",
)

# Fields of a merged claim that the historical snapshot fills when missing.
HISTORY_FILL_FIELDS = (
    "date_joined_fund", "occupation_class", "hazardous_occupation", "waiting_period",
    "gsc_benefit_period", "end_of_benefit_period", "expected_closure_date", "indexation",
    "possibly_reopened",
)

LEGACY_CLAIM_COLUMNS = (
    "member_number", "claim_type", "scheme_number", "scheme_name", "name", "gender", "date_of_birth",
    "date_incurred", "date_notified", "decision_date", "finalised_date", "date_joined_fund",
    "occupation_class", "hazardous_occupation", "waiting_period", "gsc_benefit_period",
    "end_of_benefit_period", "expected_closure_date", "indexation", "possibly_reopened", "sum_insured",
    "amount_paid", "first_payment_date", "last_payment_date", "processed_date", "multiple_payments",
    "cause_of_claim", "decision", "reason_for_closure", "outcome", "open_flag", "status", "report_run_date",
)


# --------------------------------------------------------------------------- maps


def claim_type_map(code_maps: DataFrame) -> DataFrame:
    """Raw legacy claim-type code to mapped type (exact code match)."""
    return code_maps.where(F.col("map") == "claim_type").select(
        F.col("code").alias("_t_code"), F.col("value").alias("_t_value")
    )


def map_claim_type(df: DataFrame, code_maps: DataFrame, raw_col: str = "claim_type") -> DataFrame:
    """Replace ``raw_col`` by the mapped claim type in ``claim_type``; unmapped codes become null."""
    types = claim_type_map(code_maps)
    out = df.join(types, df[raw_col] == types["_t_code"], "left")
    return out.drop(raw_col, "_t_code").withColumnRenamed("_t_value", "claim_type")


def unmapped_claim_types(ext: Extracts) -> DataFrame:
    """Raw claim-type codes the claim-type map does not cover, per source table, with row counts."""
    current = ext["open_claims"].where(F.col("report") == "current")
    opened = once_per_row(current.select("row_no", "claim_type")).select(
        F.lit("open_claims").alias("source_table"), F.col("claim_type").alias("code")
    )
    closed = once_per_row(ext["closed_claims"].select("row_no", "claim_type")).select(
        F.lit("closed_claims").alias("source_table"), F.col("claim_type").alias("code")
    )
    legacy_paid = ext["payment_extracts"].where(F.col("source") == "legacy")
    paid = once_per_row(legacy_paid.select("row_no", "payment_type")).select(
        F.lit("payment_extracts").alias("source_table"), F.col("payment_type").alias("code")
    )
    raw = opened.unionByName(closed).unionByName(paid)
    types = claim_type_map(ext["code_maps"])
    unmapped = raw.join(types, raw["code"] == types["_t_code"], "left_anti")
    return unmapped.groupBy("source_table", "code").agg(F.count(F.lit(1)).alias("rows"))


# --------------------------------------------------------------------------- closed claims and payments


def _closed_within_cutoff(closed: DataFrame, code_maps: DataFrame, end: dt.date) -> DataFrame:
    rows = map_claim_type(once_per_row(closed.drop("product", "pay_from_source")), code_maps)
    rows = rows.withColumns({c: parse_date(c) for c in CLOSED_DATE_COLUMNS})
    return rows.where(F.col("finalised_date") < F.lit(end))


def closed_claims_clean(closed: DataFrame, code_maps: DataFrame, end: dt.date) -> DataFrame:
    """Closed claims finalised before ``end``, with every repeated claim key removed entirely."""
    kept = keys_occurring_once(_closed_within_cutoff(closed, code_maps, end), KEY)
    monthly = F.when(F.col("claim_type") == "DII", F.col("insured_amount") / 12).otherwise(F.col("insured_amount"))
    return kept.withColumn("insured_amount", monthly.cast(SUM_INSURED))


def closed_claim_repeated_keys(closed: DataFrame, code_maps: DataFrame, end: dt.date) -> DataFrame:
    """Audit of the claim keys that ``closed_claims_clean`` drops because they repeat."""
    rows = _closed_within_cutoff(closed, code_maps, end)
    return (
        rows.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_list("row_no")).alias("row_nos"))
        .where(F.col("rows") > 1)
    )


def legacy_payments(payment_extracts: DataFrame, code_maps: DataFrame, end: dt.date) -> DataFrame:
    """Legacy payments processed before ``end``, with mapped claim type and parsed dates."""
    legacy_rows = payment_extracts.where(F.col("source") == "legacy").select(
        "row_no", "member_number", "payment_type", "gross_amount", "processed_date", "start", "end"
    )
    rows = map_claim_type(once_per_row(legacy_rows), code_maps, "payment_type").select(
        "member_number",
        "claim_type",
        "row_no",
        "gross_amount",
        parse_date("processed_date").alias("processed"),
        parse_date("start").alias("start_date"),
        parse_date("end").alias("end_date"),
    )
    return rows.where(F.col("processed") < F.lit(end))


def legacy_payment_totals(payment_extracts: DataFrame, code_maps: DataFrame, end: dt.date) -> DataFrame:
    """The :func:`legacy_payments`, one row per claim key.

    Totals and period bounds are null when any contributing value is null;
    ``processed_date`` is that of the group's first row.
    """
    return legacy_payments(payment_extracts, code_maps, end).groupBy(*KEY).agg(
        strict_sum("gross_amount").cast(MONEY).alias("amount_paid"),
        F.min(F.struct("row_no", "processed"))["processed"].alias("processed_date"),
        strict_min("start_date").alias("first_payment_date"),
        strict_max("end_date").alias("last_payment_date"),
        (F.count(F.lit(1)) > 1).alias("multiple_payments"),
    )


# --------------------------------------------------------------------------- open claims


def _current_sum_insured() -> F.Column:
    t = F.col("claim_type")
    return (
        F.when(t == "DII", F.col("monthly_sum_insured"))
        .when(t.isin("Death with TI", "TI"), F.col("death_sum_insured"))
        .when(t == "TPD", F.col("tpd_sum_insured"))
        .when(t == "Trauma", F.col("trauma_sum_insured"))
        .otherwise(F.lit(0))
        .cast(SUM_INSURED)
    )


def _history_sum_insured() -> F.Column:
    t = F.col("claim_type")
    return (
        F.when(t == "DII", F.col("annual_sum_insured") / 12)
        .when(t.isin("Death with TI", "TI"), F.col("death_sum_insured"))
        .when(t == "Trauma", F.col("trauma_sum_insured"))
        .otherwise(F.lit(0))
        .cast(SUM_INSURED)
    )


def legacy_sum_insured(open_claims: DataFrame, code_maps: DataFrame) -> DataFrame:
    """Sum insured of each open or historical claim from the amount column its type uses."""
    rows = once_per_row(open_claims.select(
        "row_no", "report", "claim_type", "monthly_sum_insured", "annual_sum_insured", "death_sum_insured",
        "tpd_sum_insured", "trauma_sum_insured",
    ))
    types = claim_type_map(code_maps)
    rows = rows.join(types, rows["claim_type"] == types["_t_code"], "left")
    mapped = F.when(F.col("report") == "current", F.col("_t_value")).otherwise(F.col("claim_type"))
    rows = rows.withColumn("claim_type", mapped)
    amount = F.when(F.col("report") == "current", _current_sum_insured()).otherwise(_history_sum_insured())
    return rows.select("row_no", "report", "claim_type", amount.alias("sum_insured"))


def open_claims_clean(open_claims: DataFrame, code_maps: DataFrame, params: RunParams) -> DataFrame:
    """Current open claims: no placeholder members, mapped types, sum insured, in-period runs."""
    rows = once_per_row(open_claims.where(F.col("report") == "current"))
    placeholder = never_null(F.lower("first_name").isin(*PLACEHOLDER_NAMES)) | never_null(
        F.lower("last_name").isin(*PLACEHOLDER_NAMES)
    )
    rows = map_claim_type(rows.where(~placeholder), code_maps)
    rows = rows.withColumns({c: parse_date(c) for c in OPEN_DATE_COLUMNS})
    rows = rows.withColumns({c: F.lower(c) for c in ("first_name", "last_name")})
    rows = rows.withColumns({"sum_insured": _current_sum_insured(), "open_flag": F.lit(True)})
    last_run_day = params.legacy_end + dt.timedelta(days=1)
    rows = rows.where(F.col("report_run_date").between(F.lit(params.period_start), F.lit(last_run_day)))
    return rows.select(*OPEN_COLUMNS)


def history_claims_clean(open_claims: DataFrame) -> DataFrame:
    """The historical snapshot, first record per claim key; types are already mapped."""
    rows = open_claims.where(F.col("report") == "history")
    rows = pick_per_key(rows, KEY)
    rows = rows.withColumns({c: parse_date(c) for c in OPEN_DATE_COLUMNS if c != "report_run_date"})
    rows = rows.withColumns(
        {
            "sum_insured": _history_sum_insured(),
            "open_flag": F.lit(None).cast("boolean"),
            "report_run_date": F.lit(None).cast("date"),
        }
    )
    return rows.select(*OPEN_COLUMNS)


def open_with_missing_history(open_clean: DataFrame, history: DataFrame) -> DataFrame:
    """Current open claims plus historical claims whose key is not currently open."""
    open_keys = key_stats(open_clean, KEY, F.count(F.lit(1)).alias("_n"))
    missing = join_key_stats(history, open_keys, KEY, "left_anti")
    return open_clean.unionByName(missing.withColumn("open_flag", F.lit(None).cast("boolean")))


# --------------------------------------------------------------------------- merge


def open_closed_merge(opened: DataFrame, closed: DataFrame, payments: DataFrame) -> DataFrame:
    """Full outer join of open and closed claims by key, then consolidated payments.

    Open data wins for personal and event fields; closed data wins for the
    sum insured; amount paid is the greater of the two sources.
    """
    o = opened.select(*[F.col(c).alias(f"o_{c}") for c in opened.columns])
    c = closed.select(*[F.col(x).alias(f"c_{x}") for x in closed.columns])
    cond = o["o_member_number"].eqNullSafe(c["c_member_number"]) & o["o_claim_type"].eqNullSafe(c["c_claim_type"])
    merged = o.join(c, cond, "full").withColumns(
        {
            "member_number": F.coalesce("o_member_number", "c_member_number"),
            "claim_type": F.coalesce("o_claim_type", "c_claim_type"),
        }
    )
    p = payments.select(*[F.col(x).alias(f"p_{x}") for x in payments.columns])
    merged = merged.join(
        p,
        merged["member_number"].eqNullSafe(p["p_member_number"]) & merged["claim_type"].eqNullSafe(p["p_claim_type"]),
        "left",
    )
    name = F.when(F.col("o_first_name").isNull(), F.col("c_customer_name")).otherwise(
        F.concat(F.col("o_first_name"), F.lit(", "), na_text("o_last_name"))
    )
    return merged.select(
        "member_number",
        "claim_type",
        F.coalesce("o_scheme_number", "c_policy_number").alias("scheme_number"),
        F.coalesce("o_scheme_name", "c_policy_name").alias("scheme_name"),
        name.alias("name"),
        F.coalesce("o_gender", "c_gender").alias("gender"),
        F.coalesce("o_date_of_birth", "c_date_of_birth").alias("date_of_birth"),
        F.coalesce("o_date_incurred", "c_date_of_claim").alias("date_incurred"),
        F.coalesce("o_date_notified", "c_date_notified").alias("date_notified"),
        F.col("c_decision_date").alias("decision_date"),
        F.col("c_finalised_date").alias("finalised_date"),
        F.coalesce(F.col("c_insured_amount"), F.col("o_sum_insured")).cast(SUM_INSURED).alias("sum_insured"),
        F.greatest("p_amount_paid", "c_total_gross_payment").cast(MONEY).alias("amount_paid"),
        F.coalesce("o_source_of_claim", "c_cause_of_claim").alias("cause_of_claim"),
        F.col("c_decision").alias("decision"),
        F.col("c_reason_for_closure").alias("reason_for_closure"),
        F.col("p_first_payment_date").alias("first_payment_date"),
        F.col("p_last_payment_date").alias("last_payment_date"),
        F.col("p_processed_date").alias("processed_date"),
        F.col("p_multiple_payments").alias("multiple_payments"),
        F.col("o_open_flag").alias("open_flag"),
        *[F.col(f"o_{x}").alias(x) for x in HISTORY_FILL_FIELDS],
        F.col("o_report_run_date").alias("report_run_date"),
    )


def history_backfill(merged: DataFrame, history: DataFrame) -> DataFrame:
    """Fill nine fields of merged claims from the historical snapshot where they are null."""
    h = history.select(*KEY, *[F.col(x).alias(f"h_{x}") for x in HISTORY_FILL_FIELDS])
    out = null_safe_lookup(merged, h, [(k, k) for k in KEY])
    return out.withColumns({x: F.coalesce(x, f"h_{x}") for x in HISTORY_FILL_FIELDS}).drop(
        *[f"h_{x}" for x in HISTORY_FILL_FIELDS]
    )


def _null_as_blank(c: F.Column) -> F.Column:
    return F.coalesce(c, F.lit(""))


def legacy_outcome_classify(claims: DataFrame, code_maps: DataFrame, drop_excluded: bool = False) -> DataFrame:
    """Drop claims set up in error and look up each claim's outcome by (type, decision, reason).

    Null and empty decision or reason text match each other; claims with no
    outcome are dropped, and each matching map row gives a row.  Claims mapped
    to ``Exclude`` are kept unless ``drop_excluded``.
    """
    kept = claims.where(~never_null(F.col("reason_for_closure") == "Set up in error"))
    outcomes = code_maps.where(F.col("map") == "outcome").select(
        F.col("code").alias("_o_type"),
        _null_as_blank(F.col("decision")).alias("_o_decision"),
        _null_as_blank(F.col("closure_reason")).alias("_o_reason"),
        F.col("value").alias("outcome"),
    )
    cond = (
        (kept["claim_type"] == outcomes["_o_type"])
        & (_null_as_blank(kept["decision"]) == outcomes["_o_decision"])
        & (_null_as_blank(kept["reason_for_closure"]) == outcomes["_o_reason"])
    )
    out = kept.join(outcomes, cond, "inner").drop("_o_type", "_o_decision", "_o_reason")
    out = out.where(F.col("outcome").isNotNull())
    return out.where(F.col("outcome") != "Exclude") if drop_excluded else out


# --------------------------------------------------------------------------- override feeds


def feed_status_normalize(feed_claims: DataFrame) -> DataFrame:
    """Each feed row's free-text status as Admit, Decline, Withdraw or null, by its feed's rules."""
    rows = once_per_row(feed_claims.select("row_no", "feed", "status"))
    status = F.col("status")
    outcome = None
    for feed, rules in FEED_STATUS_RULES.items():
        mapped = first_match(status, rules)
        outcome = F.when(F.col("feed") == feed, mapped) if outcome is None else outcome.when(F.col("feed") == feed, mapped)
    return rows.select("row_no", "feed", "status", outcome.otherwise(status).alias("outcome"))


def feed_rows(feed_claims: DataFrame, feed: str) -> DataFrame:
    """One feed's rows keyed like legacy claims: integer member number and legacy claim type."""
    rows = once_per_row(feed_claims.where(F.col("feed") == feed).select(
        "row_no", "member_number", "claim_type", "event_date", "notified_date", "decision_date", "amount_paid",
        "sum_insured", "status",
    ))
    claim_type = F.col("claim_type")
    if feed == "return":
        stripped = F.regexp_replace(claim_type, RETURN_TYPE_SUFFIXES, "")
        claim_type = F.when(stripped == "Death", F.lit("Death with TI")).otherwise(stripped)
    return rows.select(
        "row_no",
        F.trim("member_number").try_cast("bigint").alias("member_number"),
        claim_type.alias("claim_type"),
        "event_date",
        "notified_date",
        "decision_date",
        "amount_paid",
        "sum_insured",
        first_match("status", FEED_STATUS_RULES[feed]).alias("outcome"),
    )


def apply_feed_override(claims: DataFrame, feed_claims: DataFrame, feed: str) -> DataFrame:
    """Correct claims from one override feed; a key matching several feed rows gives several rows.

    All feeds win for event, notified and decision dates and the outcome.
    The database and submission feeds also win for the sum insured; the
    submission and return feeds raise the amount paid to the greater value.
    """
    rows = feed_rows(feed_claims, feed)
    f = rows.select(*[F.col(c).alias(f"f_{c}") for c in rows.columns])
    cond = claims["member_number"].eqNullSafe(f["f_member_number"]) & claims["claim_type"].eqNullSafe(f["f_claim_type"])
    out = claims.join(f, cond, "left")
    updates = {
        "date_incurred": F.coalesce("f_event_date", "date_incurred"),
        "date_notified": F.coalesce("f_notified_date", "date_notified"),
        "decision_date": F.coalesce("f_decision_date", "decision_date"),
        "outcome": F.coalesce("f_outcome", "outcome"),
    }
    if feed in ("database", "submission"):
        updates["sum_insured"] = F.coalesce(F.col("f_sum_insured").cast(SUM_INSURED), F.col("sum_insured"))
    if feed in ("submission", "return"):
        updates["amount_paid"] = F.greatest("amount_paid", "f_amount_paid").cast(MONEY)
    return out.withColumns(updates).drop(*[c for c in out.columns if c.startswith("f_")])


def legacy_open_closed_status(claims: DataFrame) -> DataFrame:
    """``status`` is Open for claims flagged open, Closed otherwise."""
    return claims.withColumn("status", F.when(F.col("open_flag"), F.lit("Open")).otherwise(F.lit("Closed")))


# --------------------------------------------------------------------------- whole job


class LegacyJob:
    """The legacy job's intermediate tables for one set of extracts and parameters.

    Steps are built on first use; the merged claims are saved, which
    ends the lineage of the four cleaned inputs before the overrides.
    """

    def __init__(self, ext: Extracts, params: RunParams):
        self.ext = ext
        self.params = params

    @cached_property
    def closed(self) -> DataFrame:
        return closed_claims_clean(self.ext["closed_claims"], self.ext["code_maps"], self.params.legacy_end)

    @cached_property
    def payments(self) -> DataFrame:
        return legacy_payment_totals(self.ext["payment_extracts"], self.ext["code_maps"], self.params.legacy_end)

    @cached_property
    def open(self) -> DataFrame:
        return open_claims_clean(self.ext["open_claims"], self.ext["code_maps"], self.params)

    @cached_property
    def history(self) -> DataFrame:
        return history_claims_clean(self.ext["open_claims"])

    @cached_property
    def open_all(self) -> DataFrame:
        return open_with_missing_history(self.open, self.history)

    @cached_property
    def merged(self) -> DataFrame:
        return stage_table(open_closed_merge(self.open_all, self.closed, self.payments))

    @cached_property
    def backfilled(self) -> DataFrame:
        return history_backfill(self.merged, self.history)

    @cached_property
    def classified(self) -> DataFrame:
        return legacy_outcome_classify(
            self.backfilled, self.ext["code_maps"], self.params.drop_excluded_outcomes
        )

    @cached_property
    def after_database(self) -> DataFrame:
        return apply_feed_override(self.classified, self.ext["feed_claims"], "database")

    @cached_property
    def after_submission(self) -> DataFrame:
        return apply_feed_override(self.after_database, self.ext["feed_claims"], "submission")

    @cached_property
    def after_return(self) -> DataFrame:
        return apply_feed_override(self.after_submission, self.ext["feed_claims"], "return")

    @cached_property
    def claims(self) -> DataFrame:
        return legacy_open_closed_status(self.after_return)

    def legacy_claims(self) -> DataFrame:
        return self.claims.select(*LEGACY_CLAIM_COLUMNS)


# --------------------------------------------------------------------------- reference SQL

_d = sql_parse_date

FEED_STATUS_NORMALIZE_SQL = """
SELECT DISTINCT ON (row_no) row_no, feed, status,
  CASE feed
    WHEN 'database' THEN CASE
      WHEN regexp_matches(status, 'decline|settle', 'i') THEN 'Decline'
      WHEN regexp_matches(status, 'withdra', 'i') THEN 'Withdraw'
      WHEN regexp_matches(status, 'Undetermine', 'i') THEN NULL
      WHEN regexp_matches(status, 'admit', 'i') THEN 'Admit' ELSE status END
    WHEN 'submission' THEN CASE WHEN status = 'Undetermined' THEN NULL ELSE status END
    WHEN 'return' THEN CASE
      WHEN contains(status, 'admitted (excluding') THEN 'Admit'
      WHEN regexp_matches(status, 'contractual|exclusion|eligibility|innocent|fraud|settlement|gratia|decline', 'i')
        THEN 'Decline'
      WHEN regexp_matches(status, 'withdraw', 'i') THEN 'Withdraw'
      WHEN regexp_matches(status, 'undetermined', 'i') THEN NULL ELSE status END
    ELSE status END AS outcome
FROM feed_claims
"""

LEGACY_PAYMENT_TOTALS_SQL = f"""
WITH p AS (SELECT DISTINCT ON (row_no) * FROM payment_extracts WHERE source = 'legacy'),
m AS (SELECT code, value FROM code_maps WHERE map = 'claim_type'),
j AS (SELECT p.member_number, m.value AS claim_type, p.row_no, p.gross_amount,
             {_d("p.processed_date")} AS pr, {_d("p.start")} AS s, {_d('p."end"')} AS e
      FROM p LEFT JOIN m ON p.payment_type = m.code)
SELECT member_number, claim_type,
       CASE WHEN count(gross_amount) = count(*) THEN sum(gross_amount) END::DECIMAL(18,2) AS amount_paid,
       arg_min(pr, row_no) AS processed_date,
       CASE WHEN count(s) = count(*) THEN min(s) END AS first_payment_date,
       CASE WHEN count(e) = count(*) THEN max(e) END AS last_payment_date,
       count(*) > 1 AS multiple_payments
FROM j WHERE pr < DATE '2019-06-07'
GROUP BY member_number, claim_type
"""

CLOSED_CLAIMS_CLEAN_SQL = f"""
WITH c AS (SELECT DISTINCT ON (row_no) * FROM closed_claims),
m AS (SELECT code, value FROM code_maps WHERE map = 'claim_type'),
k AS (SELECT c.member_number, m.value AS claim_type, c.policy_number, c.policy_name, c.customer_name, c.gender,
             {_d("c.date_of_birth")} AS date_of_birth, {_d("c.date_of_claim")} AS date_of_claim,
             {_d("c.date_notified")} AS date_notified, {_d("c.decision_date")} AS decision_date,
             {_d("c.finalised_date")} AS finalised_date, c.insured_amount, c.total_gross_payment,
             c.cause_of_claim, c.decision, c.reason_for_closure
      FROM c LEFT JOIN m ON c.claim_type = m.code
      WHERE {_d("c.finalised_date")} < DATE '2019-06-07')
SELECT * REPLACE (CASE WHEN claim_type = 'DII' THEN insured_amount / 12 ELSE insured_amount END::DECIMAL(22,6)
                  AS insured_amount)
FROM k QUALIFY count(*) OVER (PARTITION BY member_number, claim_type) = 1
"""

UNMAPPED_CLAIM_TYPES_SQL = """
WITH raw AS (
  SELECT 'open_claims' AS source_table, claim_type AS code
  FROM (SELECT DISTINCT ON (row_no) * FROM open_claims WHERE report = 'current')
  UNION ALL SELECT 'closed_claims', claim_type FROM (SELECT DISTINCT ON (row_no) * FROM closed_claims)
  UNION ALL SELECT 'payment_extracts', payment_type
  FROM (SELECT DISTINCT ON (row_no) * FROM payment_extracts WHERE source = 'legacy'))
SELECT source_table, code, count(*) AS rows FROM raw
WHERE code IS NULL OR code NOT IN (SELECT code FROM code_maps WHERE map = 'claim_type')
GROUP BY source_table, code
"""

LEGACY_SUM_INSURED_SQL = """
WITH o AS (SELECT DISTINCT ON (row_no) * FROM open_claims),
m AS (SELECT code, value FROM code_maps WHERE map = 'claim_type'),
t AS (SELECT o.*, CASE WHEN report = 'current' THEN m.value ELSE o.claim_type END AS mapped
      FROM o LEFT JOIN m ON o.claim_type = m.code)
SELECT row_no, report, mapped AS claim_type,
  (CASE WHEN report = 'current' THEN
     CASE WHEN mapped = 'DII' THEN monthly_sum_insured
          WHEN mapped IN ('Death with TI', 'TI') THEN death_sum_insured
          WHEN mapped = 'TPD' THEN tpd_sum_insured
          WHEN mapped = 'Trauma' THEN trauma_sum_insured ELSE 0 END
   ELSE
     CASE WHEN mapped = 'DII' THEN annual_sum_insured / 12
          WHEN mapped IN ('Death with TI', 'TI') THEN death_sum_insured
          WHEN mapped = 'Trauma' THEN trauma_sum_insured ELSE 0 END
   END)::DECIMAL(22,6) AS sum_insured
FROM t
"""

CLOSED_CLAIM_REPEATED_KEYS_SQL = f"""
WITH c AS (SELECT DISTINCT ON (row_no) * FROM closed_claims),
m AS (SELECT code, value FROM code_maps WHERE map = 'claim_type')
SELECT c.member_number, m.value AS claim_type, count(*) AS rows, list_sort(list(c.row_no)) AS row_nos
FROM c LEFT JOIN m ON c.claim_type = m.code
WHERE {_d("c.finalised_date")} < DATE '2019-06-07'
GROUP BY c.member_number, m.value HAVING count(*) > 1
"""

_OPEN_COLS = """member_number, claim_type, scheme_number, scheme_name, first_name, last_name,
  {dob} AS date_of_birth, gender, {joined} AS date_joined_fund, occupation_class, hazardous_occupation,
  {incurred} AS date_incurred, waiting_period, gsc_benefit_period, {ebp} AS end_of_benefit_period,
  {ecd} AS expected_closure_date""".format(
    dob=_d("date_of_birth"), joined=_d("date_joined_fund"), incurred=_d("date_incurred"),
    ebp=_d("end_of_benefit_period"), ecd=_d("expected_closure_date"))

OPEN_CLAIMS_CLEAN_SQL = f"""
WITH o AS (SELECT DISTINCT ON (row_no) * FROM open_claims WHERE report = 'current'),
m AS (SELECT code, value FROM code_maps WHERE map = 'claim_type'),
t AS (SELECT o.* REPLACE (m.value AS claim_type, lower(o.first_name) AS first_name, lower(o.last_name) AS last_name)
      FROM o LEFT JOIN m ON o.claim_type = m.code
      WHERE coalesce(lower(o.first_name) NOT IN ('not', 'use', 'bulk member 1', 'bulk', 'member', 'do not',
                                                 'do not use', 'not use'), true)
        AND coalesce(lower(o.last_name) NOT IN ('not', 'use', 'bulk member 1', 'bulk', 'member', 'do not',
                                                'do not use', 'not use'), true))
SELECT row_no, {_OPEN_COLS},
  (CASE WHEN claim_type = 'DII' THEN monthly_sum_insured
        WHEN claim_type IN ('Death with TI', 'TI') THEN death_sum_insured
        WHEN claim_type = 'TPD' THEN tpd_sum_insured
        WHEN claim_type = 'Trauma' THEN trauma_sum_insured ELSE 0 END)::DECIMAL(22,6) AS sum_insured,
  source_of_claim, {_d("date_notified")} AS date_notified, indexation, possibly_reopened,
  {_d("report_run_date")} AS report_run_date, true AS open_flag
FROM t WHERE {_d("report_run_date")} BETWEEN DATE '2014-01-01' AND DATE '2019-06-08'
"""

HISTORY_CLAIMS_CLEAN_SQL = f"""
WITH h AS (SELECT * FROM open_claims WHERE report = 'history'
           QUALIFY row_number() OVER (PARTITION BY member_number, claim_type ORDER BY row_no) = 1)
SELECT row_no, {_OPEN_COLS},
  (CASE WHEN claim_type = 'DII' THEN annual_sum_insured / 12
        WHEN claim_type IN ('Death with TI', 'TI') THEN death_sum_insured
        WHEN claim_type = 'Trauma' THEN trauma_sum_insured ELSE 0 END)::DECIMAL(22,6) AS sum_insured,
  source_of_claim, {_d("date_notified")} AS date_notified, indexation, possibly_reopened,
  NULL::DATE AS report_run_date, NULL::BOOLEAN AS open_flag
FROM h
"""

OPEN_WITH_MISSING_HISTORY_SQL = f"""
WITH o AS ({OPEN_CLAIMS_CLEAN_SQL}), h AS ({HISTORY_CLAIMS_CLEAN_SQL})
SELECT row_no, member_number, claim_type, sum_insured, date_incurred, date_notified, open_flag FROM o
UNION ALL
SELECT row_no, member_number, claim_type, sum_insured, date_incurred, date_notified, open_flag FROM h
WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.member_number IS NOT DISTINCT FROM h.member_number
                                  AND o.claim_type IS NOT DISTINCT FROM h.claim_type)
"""

_OPEN_ALL_SQL = f"""
ocl AS ({OPEN_CLAIMS_CLEAN_SQL}), hcl AS ({HISTORY_CLAIMS_CLEAN_SQL}),
oa AS (SELECT * FROM ocl UNION ALL
       SELECT * REPLACE (NULL::BOOLEAN AS open_flag) FROM hcl
       WHERE NOT EXISTS (SELECT 1 FROM ocl WHERE ocl.member_number IS NOT DISTINCT FROM hcl.member_number
                                         AND ocl.claim_type IS NOT DISTINCT FROM hcl.claim_type)),
cc AS ({CLOSED_CLAIMS_CLEAN_SQL}), pt AS ({LEGACY_PAYMENT_TOTALS_SQL}),
mg AS (
  SELECT coalesce(o.member_number, c.member_number) AS member_number,
         coalesce(o.claim_type, c.claim_type) AS claim_type,
         coalesce(o.scheme_number, c.policy_number) AS scheme_number,
         coalesce(o.scheme_name, c.policy_name) AS scheme_name,
         CASE WHEN o.first_name IS NULL THEN c.customer_name
              ELSE o.first_name || ', ' || coalesce(o.last_name, 'NA') END AS name,
         coalesce(o.gender, c.gender) AS gender, coalesce(o.date_of_birth, c.date_of_birth) AS date_of_birth,
         coalesce(o.date_incurred, c.date_of_claim) AS date_incurred,
         coalesce(o.date_notified, c.date_notified) AS date_notified,
         c.decision_date, c.finalised_date,
         coalesce(c.insured_amount, o.sum_insured)::DECIMAL(22,6) AS sum_insured,
         greatest(p.amount_paid, c.total_gross_payment)::DECIMAL(18,2) AS amount_paid,
         coalesce(o.source_of_claim, c.cause_of_claim) AS cause_of_claim,
         c.decision, c.reason_for_closure, p.first_payment_date, p.last_payment_date, p.processed_date,
         p.multiple_payments, o.open_flag, o.date_joined_fund, o.occupation_class, o.hazardous_occupation,
         o.waiting_period, o.gsc_benefit_period, o.end_of_benefit_period, o.expected_closure_date,
         o.indexation, o.possibly_reopened, o.report_run_date
  FROM oa o FULL JOIN cc c ON o.member_number IS NOT DISTINCT FROM c.member_number
                          AND o.claim_type IS NOT DISTINCT FROM c.claim_type
  LEFT JOIN pt p ON coalesce(o.member_number, c.member_number) IS NOT DISTINCT FROM p.member_number
                AND coalesce(o.claim_type, c.claim_type) IS NOT DISTINCT FROM p.claim_type),
bf AS (
  SELECT mg.* REPLACE (
    coalesce(mg.date_joined_fund, h.date_joined_fund) AS date_joined_fund,
    coalesce(mg.occupation_class, h.occupation_class) AS occupation_class,
    coalesce(mg.hazardous_occupation, h.hazardous_occupation) AS hazardous_occupation,
    coalesce(mg.waiting_period, h.waiting_period) AS waiting_period,
    coalesce(mg.gsc_benefit_period, h.gsc_benefit_period) AS gsc_benefit_period,
    coalesce(mg.end_of_benefit_period, h.end_of_benefit_period) AS end_of_benefit_period,
    coalesce(mg.expected_closure_date, h.expected_closure_date) AS expected_closure_date,
    coalesce(mg.indexation, h.indexation) AS indexation,
    coalesce(mg.possibly_reopened, h.possibly_reopened) AS possibly_reopened)
  FROM mg LEFT JOIN hcl h ON mg.member_number IS NOT DISTINCT FROM h.member_number
                         AND mg.claim_type IS NOT DISTINCT FROM h.claim_type),
om AS (SELECT code, CASE WHEN decision IS NULL OR decision = '' THEN 'NA' ELSE decision END AS d,
              CASE WHEN closure_reason IS NULL OR closure_reason = '' THEN 'NA' ELSE closure_reason END AS r,
              value FROM code_maps WHERE map = 'outcome'),
cl AS (
  SELECT bf.*, om.value AS outcome FROM bf JOIN om
    ON bf.claim_type = om.code
   AND CASE WHEN bf.decision IS NULL OR bf.decision = '' THEN 'NA' ELSE bf.decision END = om.d
   AND CASE WHEN bf.reason_for_closure IS NULL OR bf.reason_for_closure = '' THEN 'NA'
            ELSE bf.reason_for_closure END = om.r
  WHERE bf.reason_for_closure IS DISTINCT FROM 'Set up in error')"""

OPEN_CLOSED_MERGE_SQL = f"""
WITH {_OPEN_ALL_SQL}
SELECT member_number, claim_type, scheme_number, scheme_name, name, gender, date_of_birth, date_incurred,
       date_notified, decision_date, finalised_date, sum_insured, amount_paid, cause_of_claim, decision,
       reason_for_closure, first_payment_date, last_payment_date, processed_date, multiple_payments, open_flag
FROM mg
"""

HISTORY_BACKFILL_SQL = f"""
WITH {_OPEN_ALL_SQL}
SELECT member_number, claim_type, date_joined_fund, occupation_class, hazardous_occupation, waiting_period,
       gsc_benefit_period, end_of_benefit_period, expected_closure_date, indexation, possibly_reopened
FROM bf
"""

LEGACY_OUTCOME_CLASSIFY_SQL = f"""
WITH {_OPEN_ALL_SQL}
SELECT member_number, claim_type, decision, reason_for_closure, outcome FROM cl
"""


def _feed_sql(feed: str, source: str, target: str) -> str:
    """One override feed applied to claims CTE ``source`` as CTE ``target`` (reference SQL)."""
    claim_type = "claim_type"
    if feed == "return":
        stripped = "regexp_replace(claim_type, '-Any|-Own|-Other|-Personal', '', 'g')"
        claim_type = f"CASE WHEN {stripped} = 'Death' THEN 'Death with TI' ELSE {stripped} END"
    status = f"(SELECT outcome FROM ({FEED_STATUS_NORMALIZE_SQL}) n WHERE n.row_no = f.row_no)"
    sum_insured = "coalesce(f.sum_insured::DECIMAL(22,6), s.sum_insured)" if feed != "return" else "s.sum_insured"
    paid = "greatest(s.amount_paid, f.amount_paid)::DECIMAL(18,2)" if feed != "database" else "s.amount_paid"
    return f"""
{target}_f AS (SELECT DISTINCT ON (row_no) row_no, TRY_CAST(trim(member_number) AS BIGINT) AS member_number,
               {claim_type} AS claim_type, event_date, notified_date, decision_date, amount_paid, sum_insured
               FROM feed_claims WHERE feed = '{feed}'),
{target} AS (
  SELECT s.* REPLACE (coalesce(f.event_date, s.date_incurred) AS date_incurred,
                      coalesce(f.notified_date, s.date_notified) AS date_notified,
                      coalesce(f.decision_date, s.decision_date) AS decision_date,
                      {sum_insured} AS sum_insured,
                      coalesce({status}, s.outcome) AS outcome,
                      {paid} AS amount_paid)
  FROM {source} s LEFT JOIN {target}_f f ON s.member_number IS NOT DISTINCT FROM f.member_number
                                        AND s.claim_type IS NOT DISTINCT FROM f.claim_type)"""


_OVERRIDE_SQL = (
    _OPEN_ALL_SQL + ","
    + _feed_sql("database", "cl", "db") + ","
    + _feed_sql("submission", "db", "sb") + ","
    + _feed_sql("return", "sb", "rt")
)

DATABASE_FEED_OVERRIDE_SQL = f"""
WITH {_OVERRIDE_SQL}
SELECT member_number, claim_type, date_incurred, date_notified, decision_date, sum_insured, outcome, amount_paid
FROM db
"""

SUBMISSION_FEED_OVERRIDE_SQL = f"""
WITH {_OVERRIDE_SQL}
SELECT member_number, claim_type, date_incurred, date_notified, decision_date, sum_insured, outcome, amount_paid
FROM sb
"""

RETURN_FEED_OVERRIDE_SQL = f"""
WITH {_OVERRIDE_SQL}
SELECT member_number, claim_type, date_incurred, date_notified, decision_date, sum_insured, outcome, amount_paid
FROM rt
"""

LEGACY_CLAIMS_BUILD_SQL = f"""
WITH {_OVERRIDE_SQL}
SELECT member_number, claim_type, scheme_number, scheme_name, name, gender, date_of_birth, date_incurred,
       date_notified, decision_date, finalised_date, date_joined_fund, occupation_class, hazardous_occupation,
       waiting_period, gsc_benefit_period, end_of_benefit_period, expected_closure_date, indexation,
       possibly_reopened, sum_insured, amount_paid, first_payment_date, last_payment_date, processed_date,
       multiple_payments, cause_of_claim, decision, reason_for_closure, outcome, open_flag,
       CASE WHEN open_flag THEN 'Open' ELSE 'Closed' END AS status, report_run_date
FROM rt
"""

LEGACY_OPEN_CLOSED_STATUS_SQL = f"""
WITH {_OVERRIDE_SQL}
SELECT member_number, claim_type, open_flag, CASE WHEN open_flag THEN 'Open' ELSE 'Closed' END AS status FROM rt
"""
