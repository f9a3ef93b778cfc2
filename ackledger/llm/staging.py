"""Staging for multi-step operators that keeps their peak disk usage close to that of the largest step."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ackledger.session import session_settings
from ackledger.storage.scratch import mark_stored, scratch_folder, scratch_scope

# Each step is materialized to the shared directory, so its shuffle files can be cleaned up once it finishes.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def stage_result(spark: SparkSession, build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df`` in the shared checkpoint directory and delete its intermediate tables."""
    path = f"{scratch_folder(spark, 'outcome')}/rows"
    with scratch_scope(), session_settings(spark, _STEP_SETTINGS):
        df = build_df()
        df.write.parquet(path)
    return mark_stored(spark.read.schema(df.schema).parquet(path))
