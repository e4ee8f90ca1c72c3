"""The command line runs the daily chain and refuses a strict load."""

import datetime as dt

from bandwatch import cli

D = dt.date(2024, 3, 5)


def test_every_command_parses():
    p = cli.parser()
    cases = {
        "backfill": ["--pages", "p", "--table", "t", "--progress", "g", "--dates-per-step", "7"],
        "rebuild-day": ["--pages", "p", "--table", "t", "--run-date", "2024-03-05"],
        "alert-pass": ["--table", "t", "--rules", "r", "--outbox", "o", "--audit", "a", "--sender", "s",
                       "--recipient", "x", "--run-date", "2024-03-05", "--run-date", "2024-03-06"],
        "stream": ["--landing", "l", "--table", "t", "--checkpoint", "c", "--state", "s", "--max-files-per-trigger", "2"],
    }
    parsed = {name: p.parse_args([name, *args]) for name, args in cases.items()}
    assert parsed["backfill"].dates_per_step == 7
    assert parsed["alert-pass"].run_date == [D, D + dt.timedelta(days=1)]
    assert parsed["stream"].max_files_per_trigger == 2 and parsed["stream"].rules is None
