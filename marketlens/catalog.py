"""Job registry, and the reference SQL that defines each job's expected result."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources
from types import ModuleType

from pyspark.sql import DataFrame

# A job takes a SparkSession, the source data directory and any job-specific options.
Job = Callable[..., DataFrame]

_ENTRY_POINT_MODULES = (
    "listings.queries",
    "purchases.queries",
    "plans.queries",
    "quality.queries",
    "warehouse.queries",
    "streaming.queries",
    "estimates.queries",
    "models.queries",
    "extracts.adverts",
    "extracts.flats",
    "extracts.players",
    "extracts.sales",
)
_JOB_REFERENCE_PATTERN = re.compile(r"\$\{(\w+)\}")


def get_jobs() -> dict[str, Job]:
    """Return all public functions of the entry point modules, keyed by name."""
    return discover_jobs(
        *(import_module(f"{__package__}.{name}") for name in _ENTRY_POINT_MODULES)
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_reference_sql(job: Job) -> str | None:
    """Load the job's reference DuckDB query over the source tables, or None if it has none.

    Queries live in the `sql` directory of the job's package. They are written for clarity, not
    speed, and tests compare the job's output against them. A `${name}` placeholder expands to the
    named job's query.
    """
    package = job.__module__.rpartition(".")[0]
    sql_file = (
        resources.files(package) / "sql" / f"{job.__name__}.sql" if package else None
    )
    if sql_file is None or not sql_file.is_file():
        return None
    query = sql_file.read_text(encoding="utf-8")
    return _JOB_REFERENCE_PATTERN.sub(
        lambda match: f"({load_reference_sql(get_jobs()[match[1]])})", query
    )
