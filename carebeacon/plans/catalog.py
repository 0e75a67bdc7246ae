"""Discovery of named queries and their reference SQL."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PLANS_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every `queries` module in this package, keyed by name."""
    modules = [
        import_module(f"{__package__}.{module_info.name}.queries")
        for module_info in pkgutil.iter_modules([str(_PLANS_DIR)])
        if module_info.ispkg
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def discover_sql_files() -> dict[str, Path]:
    """Return this package's `.sql` files by name. Some are only dependencies of other files."""
    return {path.stem: path for path in sorted(_PLANS_DIR.glob("*/*.sql"))}


def build_duckdb_sql(query: str | Path) -> str:
    """Build a self-contained DuckDB statement from a query name or a `.sql` file path.

    A file can declare dependencies on other files with a `-- uses: a, b` line. These are resolved
    recursively and included as CTEs.
    """
    sql_files = discover_sql_files()
    ctes: dict[str, str] = {}

    def load_with_dependencies(path: Path) -> str:
        sql = path.read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for name in (
                    line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
                ):
                    if name not in ctes:
                        ctes[name] = load_with_dependencies(sql_files[name])
        return sql

    main_sql = load_with_dependencies(
        sql_files[query] if isinstance(query, str) else query
    )
    if not ctes:
        return main_sql
    cte_definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{main_sql})"
