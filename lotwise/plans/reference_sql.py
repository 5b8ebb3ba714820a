"""Reference SQL of the jobs, for checking them against a second engine.

Each ``sql/<job>.sql`` file states what one job returns, in plain SQL over
the raw tables ``zone_capacity``, ``section_map`` and ``sensor_readings``;
``sql/warehouse_tables.sql`` defines the dimension and facts they share.
The text is written for DuckDB and is used by the tests to compare results.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_SHARED = "warehouse_tables"


@cache
def _text(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql") if p.stem != _SHARED)


def with_warehouse_tables(body: str) -> str:
    """``body`` preceded by the shared definitions of dim_zones, fact_occupancy and joined_facts."""
    shared = "\n".join(line for line in _text(_SHARED).splitlines() if not line.startswith("--"))
    body = body.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {shared},\n{body[5:]}"
    return f"WITH {shared}\n{body}"


def reference_sql(name: str) -> str:
    """The complete reference statement of job ``name``."""
    return with_warehouse_tables(_text(name))
