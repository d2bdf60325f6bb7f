"""Discover the predefined queries and their SQL definitions by name."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERIES_DIR = Path(__file__).parent


def get_all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    packages = (
        info.name for info in pkgutil.iter_modules([str(_QUERIES_DIR)]) if info.ispkg
    )
    modules = [import_module(f"{__package__}.{name}") for name in packages]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_sql_definitions() -> dict[str, str]:
    """Return all DuckDB definitions keyed by name, expanding each ``{{name}}`` placeholder into a subquery."""
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for path in _QUERIES_DIR.glob("*/*.sql")
    }

    def render_template(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}",
            lambda match: f"(\n{render_template(match[1])})",
            templates[name],
        )

    return {name: render_template(name) for name in sorted(templates)}
