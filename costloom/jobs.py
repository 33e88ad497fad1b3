"""Registry of jobs by name. A job takes a Spark session and an input directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from costloom.market import encounters, networks, price_lists, sensitivity, services
from costloom.models import anomalies, estimates, facilities, price_levels, specialties
from costloom.plans import (
    full_run,
    generic_costs,
    ingest,
    linking,
    plan_costs,
    preparation,
    provider_costs,
    rate_files,
    releases,
    updates,
)
from costloom.quality import profiles, providers, rates, specification
from costloom.streaming import alerts, statistics, tables

_PLAN_MODULES = (
    ingest,
    rate_files,
    preparation,
    generic_costs,
    plan_costs,
    provider_costs,
    linking,
    full_run,
    releases,
)
_CHANGE_MODULES = (updates, tables, statistics, alerts)
_QUALITY_MODULES = (profiles, specification, rates, providers)
_MARKET_MODULES = (services, encounters, sensitivity, networks, price_lists)
_MODEL_MODULES = (price_levels, estimates, specialties, anomalies, facilities)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        *_PLAN_MODULES,
        *_CHANGE_MODULES,
        *_QUALITY_MODULES,
        *_MARKET_MODULES,
        *_MODEL_MODULES,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
}
