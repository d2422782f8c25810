"""The business jobs: loans, ledger, payments, change events, catalog export,
sampling and schema analytics.

Next to the job modules lie ``<query>.sql`` files: each states, in plain SQL
over the exported tables, what the job of that name returns.  They serve as
independent checks of the Spark plans and are read with :func:`reference_sql`.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The plain-SQL statement of what job ``name`` returns."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
