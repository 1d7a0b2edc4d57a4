"""Registry of predefined queries by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from railhouse.plans import (
    connectivity,
    coverage,
    feed,
    forecasting,
    growth,
    loading,
    modelling,
    monitors,
    quality,
    reporting,
    ridership,
    service,
    transfers,
    upkeep,
    warehouse,
)

_MODULES = (
    modelling,
    loading,
    transfers,
    warehouse,
    upkeep,
    ridership,
    growth,
    coverage,
    quality,
    reporting,
    feed,
    monitors,
    service,
    connectivity,
    forecasting,
)


class Plan(NamedTuple):
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


# Every public function defined in these modules is registered as a plan.
PLANS = {
    name: Plan(member, getattr(module, f"{name.upper()}_SQL", None))
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
