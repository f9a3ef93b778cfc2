"""Named queries over a directory of input tables.

Each query takes a SparkSession and the input directory and returns a DataFrame. Queries that write tables also
take an ``output`` directory. Queries with exact results have a reference implementation in ``sql/`` for the tests.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ackledger.plans import (
    acks,
    audits,
    clocks,
    devices,
    estimates,
    locks,
    predictions,
    reconciliation,
    requests,
    streams,
    topic,
    upkeep,
)

_JOBS = (acks, reconciliation, streams, upkeep)
_ANALYSES = (requests, locks, devices, topic, audits, clocks, estimates, predictions)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: query
        for module in (*_JOBS, *_ANALYSES)
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
