"""All jobs by name. Each can be called with just a session and the landing folder."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from loadbay import streaming
from loadbay.plans import (
    cleaning,
    customers,
    estimates,
    ingest,
    loads,
    orders,
    products,
    quality,
    reports,
    warehouse,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    ingest,
    cleaning,
    quality,
    loads,
    warehouse,
    orders,
    customers,
    products,
    reports,
    estimates,
    streaming,
)
JOBS: dict[str, Job] = {job.__name__: job for area in JOB_MODULES for job in area.JOBS}


def get_equivalent_sql(job: Job) -> str | None:
    """DuckDB SQL that states what the job returns by default, where SQL can state it."""
    statement = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return statement.read_text(encoding="utf-8") if statement.is_file() else None
