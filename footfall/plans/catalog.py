"""Registry of plans by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import (
    acquisition,
    estimates,
    facts,
    feed,
    kpis,
    live,
    navigation,
    predictions,
    sessions,
    store,
    traffic,
    visitors,
)

_MODULES = (
    acquisition,
    estimates,
    facts,
    feed,
    kpis,
    live,
    navigation,
    predictions,
    sessions,
    store,
    traffic,
    visitors,
)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: plan
    for module in _MODULES
    for name, plan in inspect.getmembers(module, inspect.isfunction)
    if plan.__module__ == module.__name__ and not name.startswith("_")
}

# String parsers for plan parameters, keyed by the type of the default value.
_PARAMETER_PARSERS = {
    str: str,
    int: int,
    tuple: lambda text: text.split(","),
    timedelta: lambda days: timedelta(float(days)),
}


def parse_plan_parameters(name: str, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``parameter=value`` strings into a plan's kwargs. Lists are comma-separated; durations are in days."""
    parameters = list(inspect.signature(PLANS[name]).parameters.values())[2:]
    parsers = {
        parameter.name: _PARAMETER_PARSERS[type(parameter.default)]
        for parameter in parameters
    }
    kwargs = {}
    for assignment in assignments:
        parameter, separator, raw_value = assignment.partition("=")
        if not separator or parameter not in parsers:
            raise ValueError(
                f"cannot set {assignment!r}; {name} takes {', '.join(parsers) or 'no parameters'}"
            )
        kwargs[parameter] = parsers[parameter](raw_value)
    return kwargs
