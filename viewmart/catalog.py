"""Registry of named jobs that run on a directory of tables, and their reference SQL."""

import importlib
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_JOB_PACKAGES = ("plans", "streaming", "audits", "reports", "graphs", "models")
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")
_job_registry: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a `(spark, data_dir)` function as a job under its name and return it unchanged."""
    _job_registry[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for name in _JOB_PACKAGES:
        package = importlib.import_module(f"viewmart.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items()))


def load_reference_sql(function: Job) -> str | None:
    """Load the job's reference DuckDB query from `sql/<job>.sql` in its package.

    Returns None if there is no such file, as for jobs that cannot be expressed in SQL.
    """
    package = function.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{function.__name__}.sql"
    return (
        expand_sql(sql_file.read_text(encoding="utf-8")) if sql_file.is_file() else None
    )


def expand_sql(sql: str) -> str:
    """Recursively replace each `{{name}}` with the SQL fragment in `viewmart/sql/<name>.sql`."""

    def resolve_include(match: re.Match) -> str:
        sql_file = resources.files("viewmart") / "sql" / f"{match[1]}.sql"
        return expand_sql(sql_file.read_text(encoding="utf-8"))

    return _INCLUDE_PATTERN.sub(resolve_include, sql)
