"""Reference DuckDB SQL queries for independently validating the Spark results. Intended for small tables."""

from __future__ import annotations

from importlib.resources import files


def build_corpus_sql(name: str) -> str:
    """Load the reference SQL for the named query in ``queries``."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")
