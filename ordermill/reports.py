"""Report registry. Each report takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordermill.analytics import queries as analytics
from ordermill.kpis import queries as kpis
from ordermill.models import queries as models
from ordermill.plans import queries as plans
from ordermill.quality import queries as quality
from ordermill.star import queries as star

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    name: function
    for module in (star, kpis, quality, analytics, models, plans)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
