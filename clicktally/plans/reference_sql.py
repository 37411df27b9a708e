"""Reference SQL (DuckDB dialect) that states what several queries return.

Each ``sql/<name>.sql`` is an independent, literal statement of a query's rules - brute-force
joins included - over tables registered under their own names (``activity_lines``,
``corpus_lines``). Tests run it on small tables and compare its rows with the Spark query's.
A first line ``-- uses: <preludes>`` prepends shared CTE files from the same folder.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    """The full SQL text for ``name``, with its preludes' CTEs prepended."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    first = body.splitlines()[0] if body else ""
    if first.startswith("-- uses:"):
        preludes = [(SQL_DIR / f"{used}.sql").read_text().rstrip() for used in first.split(":", 1)[1].split()]
        body = "\n".join([*preludes, *body.splitlines()[1:]])
    return body
