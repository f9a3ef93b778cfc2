"""Predicates that can be pushed down to Parquet and evaluated against page statistics."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR as a balanced tree, since chaining hundreds would overflow the stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])
