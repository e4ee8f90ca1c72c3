"""Band test of stored snapshots against per-ticker alert rules.

The rule table is unique on symbol and small next to the snapshots, so the
lookup is a broadcast hash join behind a row-count check, with a salted
shuffle join beyond it. Comparisons are exact decimals: the stored two-place
change against six-place bounds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwatch.operators.dedup import arrival_order
from bandwatch.operators.joins import lookup, semi_by_keys
from bandwatch.operators.ranking import top_per_day
from bandwatch.sources.rules import band_checks, read_rules

PCT = "price_change_percentage_24h"
ALERT_STATUSES = ("below", "above")

EVALUATION_COLUMNS = ["id", "symbol", "inserted_at", PCT, "min_pct", "max_pct"]


def band_status(pct: Column, low: Column, high: Column, has_rule: Column) -> Column:
    """no_rule, no_value, below, above or within: the first that applies.

    A value on a bound is within; an inverted band always alerts, below first.
    """
    return (
        F.when(~has_rule, F.lit("no_rule"))
        .when(pct.isNull(), F.lit("no_value"))
        .when(pct < low, F.lit("below"))
        .when(pct > high, F.lit("above"))
        .otherwise(F.lit("within"))
    )


def evaluate(snapshots: DataFrame, alert_rules: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per snapshot row (repeats kept) with its rule and status.

    ``alert_rules`` is the landed band table; its row count bounds the typed
    rule table and decides between broadcast and salted shuffle.
    """
    rules = read_rules(alert_rules).withColumn("_has_rule", F.lit(True))
    rule_rows = alert_rules.count()
    base = snapshots.select("id", "symbol", "inserted_at", PCT, *extra)
    joined = lookup(base, rules, "symbol", rule_rows)
    has_rule = F.coalesce(F.col("_has_rule"), F.lit(False))
    status = band_status(F.col(PCT), F.col("min_pct"), F.col("max_pct"), has_rule)
    return joined.select(*EVALUATION_COLUMNS, *extra, status.alias("status"))


def threshold_alerts(evaluations: DataFrame) -> DataFrame:
    """Rows outside their band, with the direction of the breach."""
    return evaluations.filter(F.col("status").isin(*ALERT_STATUSES)).withColumnRenamed(
        "status", "condition"
    )


def alerts_for_date(evaluations: DataFrame, day: dt.date | Column) -> DataFrame:
    day_col = day if isinstance(day, Column) else F.lit(day)
    return threshold_alerts(evaluations.filter(F.col("inserted_at") == day_col))


def alerts_top_ten(snapshots: DataFrame, alert_rules: DataFrame, n: int = 10) -> DataFrame:
    """Alerts among the n largest snapshots of each load date, with position."""
    top = top_per_day(snapshots, n)
    evaluated = evaluate(top, alert_rules, extra=("position",))
    return threshold_alerts(evaluated).select(*EVALUATION_COLUMNS, "condition", "position")


def daily_status_counts(evaluations: DataFrame) -> DataFrame:
    return evaluations.groupBy("inserted_at", "status").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("symbol").alias("symbols"),
    )


def missing_rules(evaluations: DataFrame, alert_rules: DataFrame) -> DataFrame:
    """Stored tickers without a usable band, and whether a band was dropped."""
    groups = (
        evaluations.filter(F.col("status") == "no_rule")
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("inserted_at").alias("first_date"),
            F.max("inserted_at").alias("last_date"),
        )
    )
    dropped = (
        band_checks(alert_rules)
        .filter(~F.col("usable"))
        .select("symbol")
        .distinct()
        .withColumn("_bad", F.lit(True))
    )
    return groups.join(dropped, "symbol", "left").select(
        "symbol", "rows", "first_date", "last_date",
        F.coalesce("_bad", F.lit(False)).alias("has_bad_rule"),
    )


def bound_hits(evaluations: DataFrame) -> DataFrame:
    """Snapshots exactly on a band edge; they pass silently on normal bands."""
    on_min = F.col(PCT) == F.col("min_pct")
    on_max = F.col(PCT) == F.col("max_pct")
    return evaluations.filter(on_min | on_max).select(
        "id", "symbol", "inserted_at", PCT,
        F.when(on_min, F.lit("min")).otherwise(F.lit("max")).alias("edge"),
        "status",
    )


def unused_rules(alert_rules: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Bands whose ticker never occurs among stored snapshots (exact match).

    The rule symbols are broadcast into the snapshot scan, so only the few
    stored symbols that have a band are shuffled.
    """
    checks = band_checks(alert_rules)
    rule_rows = alert_rules.count()
    used = semi_by_keys(snapshots.select("symbol"), checks, "symbol", rule_rows).distinct()
    return checks.join(used, "symbol", "left_anti").select("symbol", "band", "usable")


def band_suggestions(snapshots: DataFrame, alert_rules: DataFrame, min_rows: int = 20, accuracy: int = 10000) -> DataFrame:
    """2.5th and 97.5th percentile of each ticker's own stored change.

    percentile_approx merges sketches map-side, so a ticker with a third of
    all rows costs one sketch per task, not one task.
    """
    values = snapshots.filter(F.col("symbol").isNotNull() & F.col(PCT).isNotNull())
    stats = (
        values.groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(F.col(PCT).cast("double"), [0.025, 0.975], accuracy).alias("_q"),
        )
        .filter(F.col("n") >= min_rows)
    )
    rules = read_rules(alert_rules)
    out = lookup(stats, rules, "symbol", alert_rules.count())
    return out.select(
        "symbol",
        "n",
        F.col("_q")[0].alias("suggested_min"),
        F.col("_q")[1].alias("suggested_max"),
        F.col("min_pct").alias("current_min"),
        F.col("max_pct").alias("current_max"),
    )


def rule_changes(snapshots: DataFrame, alert_rules: DataFrame, draft: DataFrame) -> DataFrame:
    """Snapshot rows (repeats kept) whose status differs between the bands in
    force and a draft of them. Bounds are NULL where a version has no usable band."""
    old = evaluate(snapshots, alert_rules).withColumnsRenamed({"min_pct": "old_min_pct", "max_pct": "old_max_pct", "status": "old_status"})
    rules = read_rules(draft).select("symbol", F.col("min_pct").alias("new_min_pct"), F.col("max_pct").alias("new_max_pct"), F.lit(True).alias("_in_draft"))
    both = lookup(old, rules, "symbol", draft.count())
    new_status = band_status(F.col(PCT), F.col("new_min_pct"), F.col("new_max_pct"), F.coalesce("_in_draft", F.lit(False)))
    return both.withColumn("new_status", new_status).filter("old_status <> new_status").select(
        "id", "symbol", "inserted_at", PCT, "old_status", "new_status", "old_min_pct", "old_max_pct", "new_min_pct", "new_max_pct",
    )


def overwritten_breaches(staged: DataFrame, alert_rules: DataFrame) -> DataFrame:
    """Daily keys with a landed quote outside the band whose last landed quote is not.

    ``staged`` holds all conformed quotes. One aggregation finds both the quote
    that is stored in the end and the breaches it replaced, so a key that every
    fetch of a day repeats is reduced before the shuffle.
    """
    rows = evaluate(staged, alert_rules, extra=("fetch_seq", "market_cap_rank", "coin_id", "pos"))
    breach = F.col("status").isin(*ALERT_STATUSES)
    pct = F.when(breach, F.col(PCT))
    per_key = rows.groupBy("id").agg(
        F.min_by(F.struct("symbol", "inserted_at", F.col("status").alias("final_status"), F.col(PCT).alias("final_pct")), arrival_order()).alias("_last"),
        F.count_if(F.col("status") == "below").alias("below"),
        F.count_if(F.col("status") == "above").alias("above"),
        F.min(pct).alias("lowest_pct"),
        F.max(pct).alias("highest_pct"),
        F.max(F.when(breach, F.col("fetch_seq"))).alias("last_seq"),
    )
    lost = F.col("last_seq").isNotNull() & ~F.col("final_status").isin(*ALERT_STATUSES)
    return per_key.select("id", "_last.*", "below", "above", "lowest_pct", "highest_pct", "last_seq").filter(lost)


def outbox_delivery(evaluations: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Run dates and message ids whose numbers of queued messages and of
    successful sends differ.

    A run queues every breach stored up to its date. Breaches are counted per id
    and load date before they are repeated for each run; the broadcast side is
    the list of run dates, one row per calendar day.
    """
    breaches = threshold_alerts(evaluations).groupBy("id", "inserted_at").agg(F.count("*").alias("queued"))
    runs = F.broadcast(deliveries.select("run_date").distinct())
    queued = breaches.join(runs, F.col("inserted_at") <= F.col("run_date")).select("run_date", "id", "queued", F.lit(0).alias("sent"), F.lit(0).alias("failed"))
    accepted = F.coalesce(F.col("status_code").between(200, 299), F.lit(False))
    calls = deliveries.select("run_date", F.col("message_id").alias("id"), F.lit(0).alias("queued"), accepted.cast("int").alias("sent"), (~accepted).cast("int").alias("failed"))
    totals = queued.unionByName(calls).groupBy("run_date", "id").agg(*(F.sum(c).alias(c) for c in ("queued", "sent", "failed")))
    problem = F.when(F.col("sent") < F.col("queued"), F.lit("never_sent")).when(F.col("sent") > F.col("queued"), F.lit("not_queued"))
    return totals.select("run_date", "id", problem.alias("problem"), "queued", "sent", "failed").filter("queued <> sent")
