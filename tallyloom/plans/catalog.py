"""Discover named queries and load their SQL equivalents, where available."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyloom import plans

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return every public function in `plans` with the signature `(spark, data_dir)`, keyed by name."""
    queries = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and list(
                inspect.signature(function).parameters
            ) == ["spark", "data_dir"]:
                queries[name] = function
    return dict(sorted(queries.items()))


def load_sql_statements() -> dict[str, str]:
    """Load every `.sql` file, keyed by name. A `{{name}}` placeholder expands to that file as a subquery."""
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(plans.__file__).parent.rglob("*.sql")
    }

    def expand(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{expand(match[1])})", templates[name]
        )

    return {name: expand(name) for name in sorted(templates)}
