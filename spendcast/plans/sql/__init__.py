"""Reference SQL for the queries, one file per query, written for DuckDB.

Each file states what a query returns over views named after the input
tables (``chargeback``, ``business_units``, ``bu_hierarchy``,
``published_forecast``), for the default provider AWS and the current
month as the open month. The tests compare the Spark queries with them.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str, open_month: int | None = None) -> str:
    """The full text of ``<name>.sql``, for the given open month (``YYYYMM``) or the clock's.

    A file whose first line is ``-- with: <a>, <b>`` continues the common
    table expressions of ``<a>.sql`` and ``<b>.sql`` in that order (each of
    which may continue others); they are joined here. This is how one
    roll-up and one model body serve both the single-provider and the
    multi-provider queries.
    """
    if open_month is not None:
        day = f"DATE '{open_month // 100}-{open_month % 100:02d}-01'"
        return reference_sql(name).replace("current_date", day)
    body = _read(name)
    first, _, rest = body.partition("\n")
    if first.startswith("-- with:"):
        prefixes = [p.strip() for p in first.split(":", 1)[1].split(",")]
        return "\n".join(reference_sql(p) for p in prefixes) + "\n" + rest
    return body


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
