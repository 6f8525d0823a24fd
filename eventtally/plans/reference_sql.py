"""Reference SQL for the queries whose result can be stated exactly.

Each ``sql/<name>.sql`` file is DuckDB SQL over views named after the input tables (``activity_log``,
``click_log``, ``product_catalog``, ``int_arrays``). It is written differently from the Spark code --
outer joins instead of conditional aggregation, window frames instead of bucketed numbering, brute-force
pair joins instead of value counting -- so agreement between the two is evidence for both.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
