"""Reference SQL (DuckDB dialect) stating what the study's queries return.

Each query has ``sql/<name>.sql``; it continues the shared WITH list of
``sql/study_views.sql`` and, when its first line says ``-- uses: a b``, the
shared lists ``sql/a.sql`` and ``sql/b.sql`` too. The SQL reads views named
after the input tables. It is used to check the Spark jobs on small data.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
SHARED = ("study_views", "anova_views", "percentile_views", "variance_views", "curve_views",
          "split_views", "load_views")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    return reference_sql_with_body(_read(name))


def reference_sql_with_body(body: str) -> str:
    """The full SQL of a query body that continues the shared WITH lists."""
    first = body.splitlines()[0] if body else ""
    uses = first.split(":", 1)[1].split() if first.startswith("-- uses:") else []
    return "\n".join([_read("study_views"), *[_read(u) for u in uses], body])


def reference_queries() -> dict[str, str]:
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in SHARED)
    return {name: reference_sql(name) for name in names}
