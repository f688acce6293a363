"""Catalog of named queries and the reference SQL that defines the expected results for most of them."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

PACKAGES = ("streaming", "plans", "models", "quality", "analytics", "fraud", "learning")


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every package's ``queries`` module. Each takes a session and a data directory."""
    modules = [import_module(f"tillwater.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_reference_sql(query: Query) -> str | None:
    """Load the DuckDB statement from ``<query name>.sql`` next to the query's module, if it exists.

    These statements are written for clarity, not for scale. Tests compare query results against them.
    """
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        with_shared_terms(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def with_shared_terms(sql: str) -> str:
    """Wrap ``sql`` so it can reference the definitions in ``shared_terms.sql``."""
    shared_sql = (
        Path(__file__).with_name("shared_terms.sql").read_text(encoding="utf-8")
    )
    return f"{shared_sql}SELECT * FROM (\n{sql}\n)"
