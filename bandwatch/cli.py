"""Command-line entry points for spark-submit.

    python -m bandwatch.cli ingest --pages P --table T --run-date 2024-03-05 --mode strict --quarantine Q
    python -m bandwatch.cli daily-run --pages P --rules R --table T --outbox O --audit A --quarantine Q \\
        --run-date 2024-03-05 --sender s@example.invalid --recipient r@example.invalid
    python -m bandwatch.cli backfill --pages P --table T --progress G --quarantine Q --dates-per-step 7
    python -m bandwatch.cli rebuild-day --pages P --table T --run-date 2024-03-05
    python -m bandwatch.cli alert-pass --table T --rules R --outbox O --audit A --run-date 2024-03-05 ...
    python -m bandwatch.cli stream --landing L --table T --checkpoint C --state S [--rules R --outbox O ...]

The session is the one spark-submit provides (or a local one); its
``spark.checkpoint.dir`` must name a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from bandwatch.plans.alerting import alert_pass
from bandwatch.plans.daily import DailyPaths, daily_run, full_backfill
from bandwatch.plans.load import StrictLoadError, ingest_upsert, rebuild_day
from bandwatch.session import configure
from bandwatch.sources.rules import read_band_documents
from bandwatch.sources.tables import read_alert_rules, read_pages, read_snapshots
from bandwatch.streaming.ingest import AlertQueue, run_incremental_ingest


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="bandwatch", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)

    def command(name: str, *fields: str) -> argparse.ArgumentParser:
        c = sub.add_parser(name)
        for f in fields:
            c.add_argument(f"--{f}", required=True)
        c.add_argument("--pages-format", choices=["parquet", "json"], default="parquet")
        c.add_argument("--rules-format", choices=["table", "document"], default="table")
        return c

    c = command("ingest", "pages", "table")
    c.add_argument("--run-date", type=_date, required=True, action="append")
    c.add_argument("--mode", choices=["lenient", "strict"], default="lenient")
    c.add_argument("--quarantine")

    c = command("daily-run", "pages", "rules", "table", "outbox", "audit", "quarantine", "sender", "recipient")
    c.add_argument("--run-date", type=_date, required=True)
    c.add_argument("--mode", choices=["lenient", "strict"], default="lenient")

    c = command("backfill", "pages", "table", "progress")
    c.add_argument("--quarantine")
    c.add_argument("--dates-per-step", type=int, default=1)

    c = command("rebuild-day", "pages", "table")
    c.add_argument("--run-date", type=_date, required=True)

    c = command("alert-pass", "table", "rules", "outbox", "audit", "sender", "recipient")
    c.add_argument("--run-date", type=_date, required=True, action="append")

    c = command("stream", "landing", "table", "checkpoint", "state")
    for f in ("quarantine", "rules", "outbox", "audit", "sender", "recipient", "file-filter"):
        c.add_argument(f"--{f}")
    c.add_argument("--max-files-per-trigger", type=int)
    return p


def _rules(spark: SparkSession, args: argparse.Namespace):
    """Bands from a band table (Parquet) or from JSON band documents."""
    if args.rules_format == "document":
        return read_band_documents(spark, args.rules)
    return read_alert_rules(spark, args.rules)


def run(args: argparse.Namespace, spark: SparkSession) -> None:
    configure(spark)
    if args.command == "ingest":
        pages = read_pages(spark, args.pages, args.pages_format)
        ingest_upsert(spark, pages, args.table, args.run_date, args.mode, args.quarantine)
    elif args.command == "daily-run":
        paths = DailyPaths(args.table, args.outbox, args.audit, args.quarantine)
        daily_run(spark, read_pages(spark, args.pages, args.pages_format), _rules(spark, args), args.run_date,
                  args.sender, args.recipient, paths, args.mode)
    elif args.command == "backfill":
        full_backfill(spark, read_pages(spark, args.pages, args.pages_format), args.table, args.progress, args.quarantine,
                      args.dates_per_step)
    elif args.command == "rebuild-day":
        rebuild_day(spark, read_pages(spark, args.pages, args.pages_format), args.table, args.run_date)
    elif args.command == "alert-pass":
        alert_pass(spark, read_snapshots(spark, args.table), _rules(spark, args), args.run_date,
                   args.sender, args.recipient, args.outbox, args.audit)
    elif args.command == "stream":
        queue = None
        if args.rules:
            queue = AlertQueue(_rules(spark, args), args.sender, args.recipient, args.outbox, args.audit)
        run_incremental_ingest(spark, args.landing, args.table, args.checkpoint, args.state,
                               quarantine_path=args.quarantine, alerts=queue, file_filter=args.file_filter,
                               max_files_per_trigger=args.max_files_per_trigger, fmt=args.pages_format)


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"bandwatch-{args.command}").getOrCreate()
    try:
        run(args, spark)
    except StrictLoadError as refused:
        print(refused, file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
