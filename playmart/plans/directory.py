"""Query registry, used by the CLI and other callers to look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from playmart.plans import (
    artists,
    changes,
    charts,
    exports,
    landing,
    lookups,
    quality,
    recommendations,
    responses,
    retrieval,
    staging,
    stand_ins,
    streams,
    warehouse,
)

# Listed in pipeline order.
_MODULES = (
    landing,
    stand_ins,
    staging,
    responses,
    artists,
    changes,
    warehouse,
    quality,
    charts,
    lookups,
    recommendations,
    retrieval,
    streams,
    exports,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
