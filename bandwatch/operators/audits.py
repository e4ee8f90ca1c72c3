"""Data-quality audits and monitoring views over snapshots and decoded quotes.

Every audit is an aggregation or a filter. Grouped outputs that list values
(names, coin ids, ticker variants) collect only distinct values, which
partial aggregation de-duplicates map-side, so a hot group never carries its
raw rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwatch.functions.coercion import round_cents
from bandwatch.functions.text import fold_ticker, key_date
from bandwatch.schemas import SNAPSHOT_COLUMNS

PCT = "price_change_percentage_24h"


def _micros_between(start: str, end: str) -> Column:
    """Whole microseconds from column ``start`` to column ``end`` (NTZ)."""
    return F.expr(f"timestampdiff(MICROSECOND, `{start}`, `{end}`)")


def _micros(ts: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{ts}`)")


def stale_quotes(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose quote time is on an earlier day than their load date."""
    quote_day = F.to_date("last_updated")
    return snapshots.filter(
        F.col("last_updated").isNotNull() & (quote_day < F.col("inserted_at"))
    ).select(
        "id", "inserted_at", "last_updated",
        F.datediff("inserted_at", quote_day).alias("days_behind"),
    )


def key_date_mismatch(snapshots: DataFrame) -> DataFrame:
    """Rows whose daily key names another date than their load date."""
    id_date = key_date(F.col("id"))
    return (
        snapshots.select("id", "inserted_at", id_date.alias("id_date"))
        .filter(F.col("id_date").isNull() | (F.col("id_date") != F.col("inserted_at")))
        .withColumn("days", F.datediff("inserted_at", "id_date"))
    )


def duplicate_ids(snapshots: DataFrame) -> DataFrame:
    """Daily keys stored on several rows, how many differ, and their names.

    Exact copies are collapsed first (hashing whole rows spreads even a hot
    key), then ids with two or more rows are kept.
    """
    distinct_rows = snapshots.groupBy(*SNAPSHOT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        distinct_rows.groupBy("id")
        .agg(
            F.sum("_n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.array_sort(F.collect_set("name")).alias("names"),
        )
        .filter(F.col("rows") >= 2)
    )


def ticker_collisions(records: DataFrame) -> DataFrame:
    """(fetch_seq, symbol) pairs shared by two or more distinct coin ids.

    A NULL coin id counts as one value. Copies of a page change no distinct
    count, so copied pages need not be removed first.
    """
    return (
        records.filter(F.col("symbol").isNotNull())
        .groupBy("fetch_seq", "symbol")
        .agg(
            (
                F.count_distinct("coin_id")
                + F.max(F.col("coin_id").isNull().cast("int"))
            ).alias("coins"),
            F.array_sort(F.collect_set("coin_id")).alias("coin_ids"),
            F.min("run_date").alias("run_date"),
        )
        .filter(F.col("coins") >= 2)
        .select("fetch_seq", "symbol", "run_date", F.col("coins").cast("long").alias("coins"), "coin_ids")
    )


def latest_per_symbol(snapshots: DataFrame) -> DataFrame:
    """Most recently loaded snapshot of every ticker (current view)."""
    order = F.struct(
        (-F.unix_date("inserted_at")).alias("k0"),
        F.col("last_updated").isNull().alias("k1"),
        (-_micros("last_updated")).alias("k2"),
        F.col("market_cap_rank").isNull().alias("k3"),
        F.col("market_cap_rank").alias("k4"),
        F.col("name").isNull().alias("k5"),
        F.col("name").alias("k6"),
    )
    cols = ["id", "inserted_at", "last_updated", "current_price", "market_cap", PCT]
    return (
        snapshots.filter(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.min_by(F.struct(*cols), order).alias("_w"))
        .select("symbol", *[F.col(f"_w.{c}") for c in cols])
    )


def case_clashes(alert_rules: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Tickers that differ only by case or surrounding white space."""
    symbols = (
        alert_rules.select("symbol", F.lit(1).alias("_rule"))
        .unionByName(snapshots.select("symbol", F.lit(0).alias("_rule")))
        .filter(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.max("_rule").alias("_rule"))
    )
    return (
        symbols.groupBy(fold_ticker(F.col("symbol")).alias("folded"))
        .agg(
            F.array_sort(F.collect_list("symbol")).alias("variants"),
            F.sum("_rule").cast("int").alias("in_rules"),
        )
        .filter(F.size("variants") >= 2)
    )


def approx_distinct_symbols(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tickers per load date."""
    return staged.groupBy(F.col("inserted_at").alias("run_date")).agg(
        F.approx_count_distinct("symbol", rsd).cast("double").alias("approx_symbols")
    )


def pct_change_percentiles(staged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate 5th, 50th and 95th percentiles per date."""
    values = staged.filter(F.col(PCT).isNotNull())
    q = F.percentile_approx(F.col(PCT).cast("double"), [0.05, 0.5, 0.95], accuracy)
    return values.groupBy(F.col("inserted_at").alias("run_date")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select(
        "run_date", "n",
        F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"),
    )


def sub_cent_prices(checked_records: DataFrame) -> DataFrame:
    """Valid quotes whose positive price stores as 0.00.

    Takes decoded rows with their reject reason and daily key, so the raw and
    the stored price come from the same element without a join.
    """
    raw = F.col("current_price")
    return checked_records.filter(
        F.col("reason").isNull() & (raw > 0) & (round_cents(raw) == 0)
    ).select("fetch_seq", "pos", "id", raw.alias("raw_price"))


def stale_page_quotes(staged_with_fetch: DataFrame, max_age_minutes: int = 60) -> DataFrame:
    """Quotes whose provider time lags their page's fetch by more than L minutes."""
    lag = _micros_between("last_updated", "fetched_at")
    return staged_with_fetch.filter(lag > F.lit(max_age_minutes * 60_000_000)).select(
        "fetch_seq", "pos", "id", "fetched_at", "last_updated",
        F.floor(lag / F.lit(60_000_000)).cast("long").alias("lag_minutes"),
    )
