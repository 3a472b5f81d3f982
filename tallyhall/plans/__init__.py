"""Jobs and pipelines composed from the operators."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """Reference SQL (DuckDB dialect) stating what job ``name`` returns, if any.

    The SQL reads the input tables as views named ``sales_feed``,
    ``landing_files``, ``ingest_runs``, ``quality_rules`` and ``table_refreshes``;
    tests compare each job with it.
    """
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
