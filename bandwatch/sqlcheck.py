"""SQL statements of what some queries return, for checking the Spark jobs.

Each ``<query>.sql`` file sits beside the module that implements the query
and is written for DuckDB over views named market_pages, market_history and
alert_rules. Parameters a job takes from the data (such as the latest load
date) are taken the same way in the SQL.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGES = ("bandwatch.operators", "bandwatch.sources", "bandwatch.plans")


def check_sql() -> dict[str, str]:
    """Query name -> SQL text, for every .sql file in the library."""
    out: dict[str, str] = {}
    for package in SQL_PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
