"""Job entry points: each reads the tables in one folder and returns a result.

Every function takes ``(spark, tables)`` where ``tables`` is a folder holding
``market_pages.parquet``, ``market_history.parquet`` and
``alert_rules.parquet``. Parameters that a daily job would receive (a run
date, a page size) are taken from the data when not given:

* listing and per-date alert views use the latest stored load date;
* the upsert reports use the first landed run date, where the new loads
  overlap the stored history;
* the daily chain jobs use the latest landed run date, and the alert pass alone
  the latest stored load date.

Jobs that write (alert pass, day rebuild) write into a fresh folder under
the session's shared checkpoint folder and return what they wrote, read
back. The upsert reports write the day's batch there once, as they read it
twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.operators import audits, coins, evaluate as ev, history, merge, ranking, trends
from bandwatch.operators.conform import daily_key, quote_rejects as reject_quotes
from bandwatch.operators.conform import stage_batch as conform_quotes
from bandwatch.operators.conform import with_reject_reason
from bandwatch.operators.dedup import latest_per_key as last_fetch_wins
from bandwatch.plans import alerting, derived, load
from bandwatch.plans.storage import materialize, new_work_dir
from bandwatch.sources import drift
from bandwatch.sources import pages as page_source
from bandwatch.sources import rules as rule_source
from bandwatch.sources.tables import (
    ALERT_RULES,
    DELIVERIES,
    DRAFT_RULES,
    HISTORY,
    PAGES,
    TRIAL_PAGES,
    read_alert_rules,
    read_pages,
    read_snapshots,
    table_path,
)

SENDER = "alerts@example.invalid"
RECIPIENT = "desk@example.invalid"
STALE_MINUTES = 60


def _pages(spark: SparkSession, tables: str) -> DataFrame:
    return read_pages(spark, table_path(tables, PAGES))


def _history(spark: SparkSession, tables: str) -> DataFrame:
    return read_snapshots(spark, table_path(tables, HISTORY))


def _spread_pages(spark: SparkSession, tables: str) -> DataFrame:
    """All landed rows (copies included), spread for decoding."""
    return page_source.spread_pages(_pages(spark, tables))


def _rules(spark: SparkSession, tables: str) -> DataFrame:
    return read_alert_rules(spark, table_path(tables, ALERT_RULES))


def _records(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded quotes of accepted pages, each fetch_seq once."""
    return page_source.records_to_rows(page_source.distinct_pages(_pages(spark, tables)))


def _checkable(spark: SparkSession, tables: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """The same quotes, for queries that check whether they can be stored."""
    return page_source.checkable_rows(page_source.distinct_pages(_pages(spark, tables)), carry)


def latest_load_date(snapshots: DataFrame) -> Column:
    """The latest stored inserted_at, as a scalar subquery evaluated inside the plan."""
    return snapshots.select(F.max("inserted_at")).scalar()


def first_run_date(pages: DataFrame) -> dt.date | None:
    return pages.select(F.min("run_date")).first()[0]


def last_run_date(pages: DataFrame) -> dt.date | None:
    return pages.select(F.max("run_date")).first()[0]


# Alert evaluation over the stored snapshots.

def evaluate_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    return ev.evaluate(_history(spark, tables), _rules(spark, tables))


def threshold_alerts(spark: SparkSession, tables: str) -> DataFrame:
    return ev.threshold_alerts(evaluate_snapshots(spark, tables))


def alerts_for_date(spark: SparkSession, tables: str, day: dt.date | None = None) -> DataFrame:
    history = _history(spark, tables)
    target = day if day is not None else latest_load_date(history)
    return ev.alerts_for_date(ev.evaluate(history, _rules(spark, tables)), target)


def alerts_top_ten(spark: SparkSession, tables: str) -> DataFrame:
    return ev.alerts_top_ten(_history(spark, tables), _rules(spark, tables))


def daily_status_counts(spark: SparkSession, tables: str) -> DataFrame:
    return ev.daily_status_counts(evaluate_snapshots(spark, tables))


def missing_rules(spark: SparkSession, tables: str) -> DataFrame:
    rules = _rules(spark, tables)
    return ev.missing_rules(ev.evaluate(_history(spark, tables), rules), rules)


def rule_changes(spark: SparkSession, tables: str) -> DataFrame:
    """What the edited bands in ``alert_rules_draft.parquet`` would change."""
    draft = read_alert_rules(spark, table_path(tables, DRAFT_RULES))
    return ev.rule_changes(_history(spark, tables), _rules(spark, tables), draft)


def outbox_delivery(spark: SparkSession, tables: str) -> DataFrame:
    """Queued messages never sent, and sends that no queued message explains."""
    return ev.outbox_delivery(evaluate_snapshots(spark, tables), spark.read.parquet(table_path(tables, DELIVERIES)))


def overwritten_breaches(spark: SparkSession, tables: str) -> DataFrame:
    """Breaches that landed quotes showed and a later load of the day overwrote."""
    return ev.overwritten_breaches(conform_quotes(_checkable(spark, tables)), _rules(spark, tables))


def bound_hits(spark: SparkSession, tables: str) -> DataFrame:
    return ev.bound_hits(evaluate_snapshots(spark, tables))


def unused_rules(spark: SparkSession, tables: str) -> DataFrame:
    return ev.unused_rules(_rules(spark, tables), _history(spark, tables))


def band_suggestions(spark: SparkSession, tables: str) -> DataFrame:
    return ev.band_suggestions(_history(spark, tables), _rules(spark, tables))


# Audits of the stored snapshots.

def stale_quotes(spark: SparkSession, tables: str) -> DataFrame:
    return audits.stale_quotes(_history(spark, tables))


def duplicate_ids(spark: SparkSession, tables: str) -> DataFrame:
    return audits.duplicate_ids(_history(spark, tables))


def latest_per_symbol(spark: SparkSession, tables: str) -> DataFrame:
    return audits.latest_per_symbol(_history(spark, tables))


def key_date_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    return audits.key_date_mismatch(_history(spark, tables))


def case_clashes(spark: SparkSession, tables: str) -> DataFrame:
    return audits.case_clashes(_rules(spark, tables), _history(spark, tables))


def top_by_market_cap(spark: SparkSession, tables: str, day: dt.date | None = None,
                      per_page: int = 10, page: int = 1) -> DataFrame:
    history = _history(spark, tables)
    target = day if day is not None else latest_load_date(history)
    return ranking.top_by_market_cap(history, target, per_page, page)


def top_per_day(spark: SparkSession, tables: str) -> DataFrame:
    return ranking.top_per_day(_history(spark, tables), 10)


def top_ten_turnover(spark: SparkSession, tables: str) -> DataFrame:
    return trends.top_ten_turnover(_history(spark, tables), 10)


def breach_streaks(spark: SparkSession, tables: str) -> DataFrame:
    return trends.breach_streaks(evaluate_snapshots(spark, tables))


# Rules.

def read_rules(spark: SparkSession, tables: str) -> DataFrame:
    return rule_source.read_rules(_rules(spark, tables))


def rule_problems(spark: SparkSession, tables: str) -> DataFrame:
    return rule_source.rule_problems(_rules(spark, tables))


# Landed pages and decoded quotes.

def page_rejects(spark: SparkSession, tables: str) -> DataFrame:
    return page_source.page_rejects(_spread_pages(spark, tables))


def status_code_counts(spark: SparkSession, tables: str) -> DataFrame:
    return page_source.status_code_counts(_spread_pages(spark, tables))


def late_pages(spark: SparkSession, tables: str) -> DataFrame:
    return page_source.late_pages(_pages(spark, tables))


def records_to_rows(spark: SparkSession, tables: str) -> DataFrame:
    return _records(spark, tables)


def payload_key_census(spark: SparkSession, tables: str) -> DataFrame:
    return page_source.payload_key_census(page_source.distinct_pages(_pages(spark, tables)))


def format_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Days on which a key of the provider's trial pages changed its JSON type."""
    return drift.format_changes(page_source.distinct_pages(read_pages(spark, table_path(tables, TRIAL_PAGES))))


def quote_rejects(spark: SparkSession, tables: str) -> DataFrame:
    return reject_quotes(_checkable(spark, tables))


def stage_batch(spark: SparkSession, tables: str) -> DataFrame:
    return conform_quotes(_checkable(spark, tables))


def latest_per_key(spark: SparkSession, tables: str) -> DataFrame:
    return last_fetch_wins(conform_quotes(_checkable(spark, tables)))


def page_order_breaks(spark: SparkSession, tables: str) -> DataFrame:
    pages = page_source.distinct_pages(_pages(spark, tables))
    return ranking.page_order_breaks(page_source.gate(pages))


def ticker_collisions(spark: SparkSession, tables: str) -> DataFrame:
    # Copies of a page cannot change a distinct count: no de-duplication needed.
    records = page_source.records_to_rows(_spread_pages(spark, tables))
    return audits.ticker_collisions(records)


def approx_distinct_symbols(spark: SparkSession, tables: str) -> DataFrame:
    records = page_source.checkable_rows(_spread_pages(spark, tables))
    return audits.approx_distinct_symbols(conform_quotes(records))


def pct_change_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    return audits.pct_change_percentiles(conform_quotes(_checkable(spark, tables)))


def sub_cent_prices(spark: SparkSession, tables: str) -> DataFrame:
    checked = with_reject_reason(_checkable(spark, tables)).withColumn(
        "id", daily_key(F.col("symbol"), F.col("run_date"))
    )
    return audits.sub_cent_prices(checked)


def stale_page_quotes(spark: SparkSession, tables: str, max_age_minutes: int = STALE_MINUTES) -> DataFrame:
    staged = conform_quotes(_checkable(spark, tables, carry=("fetched_at",)), carry=("fetched_at",))
    return audits.stale_page_quotes(staged, max_age_minutes)


# Upsert halves for one run date, computed without writing.

def _batch_for(spark: SparkSession, pages: DataFrame, run_date: dt.date) -> DataFrame:
    """The day's batch, written once: both upsert halves read it twice."""
    outcomes = load.page_outcomes(pages.filter(F.col("run_date") == F.lit(run_date)))
    return materialize(load.daily_batch(outcomes), "batch")


def update_matched(spark: SparkSession, tables: str, run_date: dt.date | None = None) -> DataFrame:
    pages = _pages(spark, tables)
    day = run_date or first_run_date(pages)
    return merge.update_matched(_history(spark, tables), _batch_for(spark, pages, day))


def find_new_rows(spark: SparkSession, tables: str, run_date: dt.date | None = None) -> DataFrame:
    pages = _pages(spark, tables)
    day = run_date or first_run_date(pages)
    return merge.find_new_rows(_history(spark, tables), _batch_for(spark, pages, day))


def upsert_changes(spark: SparkSession, tables: str, run_date: dt.date | None = None) -> DataFrame:
    pages = _pages(spark, tables)
    day = run_date or first_run_date(pages)
    return merge.upsert_changes(_history(spark, tables), _batch_for(spark, pages, day))


# Daily chain jobs that write into a fresh work folder.

def strict_load(spark: SparkSession, tables: str, run_date: dt.date | None = None) -> DataFrame:
    pages = _pages(spark, tables)
    day = run_date or last_run_date(pages)
    return load.strict_problems(pages, day)


def alert_pass(spark: SparkSession, tables: str, run_date: dt.date | None = None,
               sender: str = SENDER, recipient: str = RECIPIENT) -> DataFrame:
    history = _history(spark, tables)
    day = run_date or history.select(F.max("inserted_at")).first()[0]
    work = new_work_dir(spark, "alert-pass")
    return alerting.alert_pass(
        spark, history, _rules(spark, tables), day, sender, recipient,
        f"{work}/outbox", f"{work}/audit", f"{work}/stage",
    )


def unsent_alerts(spark: SparkSession, tables: str, run_date: dt.date | None = None,
                  sender: str = SENDER, recipient: str = RECIPIENT) -> DataFrame:
    """The alert pass without messages that were delivered on an earlier day."""
    history = _history(spark, tables)
    day = run_date or history.select(F.max("inserted_at")).first()[0]
    work = new_work_dir(spark, "unsent-alerts")
    return alerting.alert_pass(
        spark, history, _rules(spark, tables), day, sender, recipient, f"{work}/outbox", f"{work}/audit", f"{work}/stage",
        deliveries=spark.read.parquet(table_path(tables, DELIVERIES)),
    )


def rebuild_day(spark: SparkSession, tables: str, run_date: dt.date | None = None) -> DataFrame:
    pages = _pages(spark, tables)
    day = run_date or last_run_date(pages)
    work = new_work_dir(spark, "rebuild-day")
    return load.rebuild_day(spark, pages, f"{work}/table", day, f"{work}/stage")


# Tables derived from the history and from all landed quotes.

def missed_days(spark: SparkSession, tables: str) -> DataFrame:
    """Days that a ticker's stored series lacks."""
    return history.missed_days(_history(spark, tables))


def change_check(spark: SparkSession, tables: str) -> DataFrame:
    """The provider's 24-hour change beside the change of the stored prices."""
    return history.change_check(_history(spark, tables))


def market_index(spark: SparkSession, tables: str) -> DataFrame:
    """Daily index of the ten largest coins."""
    return history.market_index(_history(spark, tables))


def repair_history(spark: SparkSession, tables: str) -> DataFrame:
    """The stored history with one row per daily key; the rest is in quarantine."""
    work = new_work_dir(spark, "repair-history")
    return derived.repair_history(_history(spark, tables), f"{work}/snapshots", f"{work}/quarantine")


def coin_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Register of each coin's tickers, names and logos over time."""
    width = coins.fetch_width(_pages(spark, tables))
    return derived.replace_table(coins.coin_versions(_records(spark, tables), width), f"{new_work_dir(spark, 'coin-versions')}/register")


def daily_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Daily open, high, low and close of every coin, at full precision."""
    quotes = _checkable(spark, tables).withColumn("exact_price", F.col("current_price"))
    bars = coins.daily_bars(conform_quotes(quotes, carry=("exact_price",)))
    return derived.replace_table(bars, f"{new_work_dir(spark, 'daily-bars')}/bars", "quote_date")


def ticker_history(spark: SparkSession, tables: str) -> DataFrame:
    """Price trend and volatility per ticker and day, stored by ticker."""
    path = f"{new_work_dir(spark, 'ticker-history')}/tickers"
    return derived.replace_ticker_table(spark, history.ticker_trends(_history(spark, tables)), "ticker_history", path)
