"""Discovery of the package's jobs and the reference SQL that specifies their output."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame

from ledgermill import plans, streaming

type Job = Callable[..., DataFrame]


@cache
def jobs() -> dict[str, Job]:
    """Return all jobs by name: public functions taking ``(spark, source)``, excluding readers."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            members = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            jobs_by_name |= {
                name: function for name, function in members if _is_job(name, function)
            }
    return dict(sorted(jobs_by_name.items()))


def _is_job(name: str, function: Callable[..., object]) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return parameters[:2] == ["spark", "source"] and not name.startswith(("_", "read_"))


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a SQL statement with the given name exists."""
    return name in _find_sql_files()


def load_sql(name: str) -> str:
    """Load a DuckDB SQL statement that queries views named after the landed tables.

    Each ``${other}`` placeholder is recursively replaced by the statement with that name.
    """
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    substitutions = {
        identifier: load_sql(identifier) for identifier in template.get_identifiers()
    }
    return template.safe_substitute(substitutions)
