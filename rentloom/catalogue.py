"""Registry of jobs by name. A job is a public function taking ``(spark, data_dir)`` in one of ``JOB_MODULES``."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rentloom.geography import jobs as geography
from rentloom.market import jobs as market
from rentloom.models import jobs as models
from rentloom.plans import jobs as plans
from rentloom.quality import jobs as quality
from rentloom.short_stays import jobs as short_stays
from rentloom.streaming import jobs as streaming
from rentloom.traces import cleaning, ingestion, star

JOB_MODULES = (
    plans,
    quality,
    market,
    geography,
    short_stays,
    models,
    streaming,
    ingestion,
    cleaning,
    star,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
