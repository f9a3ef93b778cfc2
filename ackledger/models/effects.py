"""Decompose a per-request metric into an intercept and additive effects per machine and request type."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, expr, lit, ln

from ackledger.operators.skew import skew_aware_join
from ackledger.storage.scratch import mark_stored, stage
from ackledger.storage.tables import SnapshotTable

LEVEL = "level"
MACHINE = "machine"
TYPE = "type"
_KEY_COLUMNS = {MACHINE: "machine_id", TYPE: "trigger_type"}

# Up to this many types, fit with one pass and a small linear system. Above it, use iterative backfitting.
_MAX_DIRECT_SOLVE_TYPES = 16
_MAX_ITERATIONS = 1_000
_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Effects:
    """A table of ``effect_of``, ``member_id``, ``requests`` and ``effect``. The intercept has a null ``member_id``."""

    table: DataFrame

    @classmethod
    def of(cls, intercept: float, machines: DataFrame, types: DataFrame) -> "Effects":
        """Build a model from an intercept and DataFrames of key, ``requests`` and ``effect``."""
        table = machines.sparkSession.range(1, numPartitions=1).select(
            lit(LEVEL).alias("effect_of"), lit(float(intercept)).alias("effect")
        )
        for kind, df in ((MACHINE, machines), (TYPE, types)):
            member_id = col(_KEY_COLUMNS[kind]).cast("long").alias("member_id")
            df = df.select(
                lit(kind).alias("effect_of"), member_id, "requests", "effect"
            )
            table = df.unionByName(table, allowMissingColumns=True)
        return cls(table)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Effects":
        return cls(SnapshotTable(spark, path).read())

    def save(self, path: str) -> None:
        SnapshotTable(self.table.sparkSession, path).replace(self.table)

    def with_score(self, requests: DataFrame) -> DataFrame:
        """Add ``score``: the intercept plus the machine and type effects. An unseen machine or type contributes 0."""
        table = stage(self.table)
        intercept = table.where(col("effect_of") == LEVEL).select("effect").scalar()
        for kind, key in _KEY_COLUMNS.items():
            effect_lookup = table.where(col("effect_of") == kind).select(
                col("member_id").alias(key), col("effect").alias(f"{kind}_effect")
            )
            requests = skew_aware_join(requests, mark_stored(effect_lookup), [key])
        effect_cols = [f"{kind}_effect" for kind in _KEY_COLUMNS]
        return (
            requests.fillna(0.0, effect_cols)
            .withColumn("score", sum(map(col, effect_cols), intercept))
            .drop(*effect_cols)
        )


def fit_effects(requests: DataFrame, target: Column, penalty: float) -> Effects:
    """Fit a mean-centered ridge regression, minimizing squared errors plus ``penalty`` times the squared effects."""
    pair_stats = stage(
        requests.groupBy(*_KEY_COLUMNS.values()).agg(
            count("*").alias("requests"), F.sum(target).alias("total")
        )
    )
    intercept = pair_stats.select(F.sum("total") / F.sum("requests")).first()[0] or 0.0
    pair_stats = mark_stored(
        pair_stats.withColumn("excess", col("total") - col("requests") * intercept)
    )
    types = (
        _aggregate_totals(pair_stats, "trigger_type")
        .limit(_MAX_DIRECT_SOLVE_TYPES + 1)
        .toArrow()
    )
    if 0 < len(types) <= _MAX_DIRECT_SOLVE_TYPES:
        return Effects.of(intercept, *_solve_directly(pair_stats, types, penalty))
    return Effects.of(intercept, *_solve_by_backfitting(pair_stats, penalty))


def estimate_latency_effects(facts: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Estimate the ``factor`` by which each machine and each request type multiplies ack latency."""
    effects = fit_effects(facts.where(col("latency_ms") > 0), ln("latency_ms"), penalty)
    return effects.table.where(col("effect_of") != LEVEL).select(
        "effect_of", "member_id", "requests", exp("effect").alias("factor")
    )


def _aggregate_totals(
    pair_stats: DataFrame, key: str, *extra_aggs: Column
) -> DataFrame:
    return pair_stats.groupBy(key).agg(
        F.sum("requests").alias("requests"),
        F.sum("excess").alias("excess"),
        *extra_aggs,
    )


def _solve_directly(
    pair_stats: DataFrame, types: pa.Table, penalty: float
) -> tuple[DataFrame, DataFrame]:
    """Eliminate the machine effects in one pass, solve a linear system for the type effects, then back-substitute."""
    count_cols = {
        f"of_type_{i}": type_id
        for i, type_id in enumerate(types["trigger_type"].to_pylist())
    }
    count_aggs = [
        expr(f"sum(if(trigger_type = {type_id}, requests, 0)) AS {name}")
        for name, type_id in count_cols.items()
    ]
    machines = _aggregate_totals(pair_stats, "machine_id", *count_aggs).withColumn(
        "weight", 1 / (col("requests") + penalty)
    )
    sum_exprs = [
        f"sum(weight * {row} * {column})"
        for row in count_cols
        for column in (*count_cols, "excess")
    ]
    correction = np.array(machines.selectExpr(*sum_exprs).first()).reshape(
        len(count_cols), -1
    )
    schur_complement = (
        np.diag(types["requests"].to_numpy() + penalty) - correction[:, :-1]
    )
    type_effects = np.linalg.solve(
        schur_complement, types["excess"].to_numpy() - correction[:, -1]
    )
    type_contribution = sum(
        col(name) * float(effect) for name, effect in zip(count_cols, type_effects)
    )
    return (
        machines.withColumn(
            "effect", (col("excess") - type_contribution) * col("weight")
        ),
        pair_stats.sparkSession.createDataFrame(
            types.append_column("effect", pa.array(type_effects))
        ),
    )


def _solve_by_backfitting(
    pair_stats: DataFrame, penalty: float
) -> tuple[DataFrame, DataFrame]:
    """Alternately refit machine and type effects, keeping both distributed, until the type effects converge."""

    def refit(key: str, other_key: str, other_effects: DataFrame) -> DataFrame:
        joined = skew_aware_join(
            pair_stats,
            mark_stored(other_effects.select(other_key, "effect")),
            [other_key],
            "inner",
        )
        residuals = joined.withColumn(
            "excess", col("excess") - col("requests") * col("effect")
        )
        return stage(
            _aggregate_totals(residuals, key).withColumn(
                "effect", col("excess") / (col("requests") + penalty)
            )
        )

    types = stage(
        _aggregate_totals(pair_stats, "trigger_type").withColumn("effect", lit(0.0))
    )
    for _ in range(_MAX_ITERATIONS):
        machines = refit("machine_id", "trigger_type", types)
        previous_types = types
        types = refit("trigger_type", "machine_id", machines)
        comparison = types.join(
            previous_types.select("trigger_type", col("effect").alias("earlier")),
            "trigger_type",
        )
        if comparison.where(
            F.abs(col("effect") - col("earlier")) > _TOLERANCE
        ).isEmpty():
            return machines, types
        # Shifting a constant between machine and type effects leaves predictions unchanged. Backfitting
        # converges slowly in that direction, so apply the shift that minimizes the penalty directly.
        signed_effects = machines.select("effect").unionByName(
            types.select((-col("effect")).alias("effect"))
        )
        types = mark_stored(
            types.withColumn(
                "effect",
                col("effect") + signed_effects.select(avg("effect")).first()[0],
            )
        )
    raise ArithmeticError(
        f"the effects have not settled after {_MAX_ITERATIONS} passes"
    )
