"""Parquet readers for the input tables, which always use the declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ackledger import schemas
from ackledger.storage.scratch import mark_stored, input_bytes

# Spark's minimum file split size, regardless of how many cores are idle.
_SPLIT_BYTES = 4 * 1024 * 1024

# Below this size, a single task parses the input in the time a shuffle would take.
_MIN_REPARTITION_BYTES = 1024 * 1024


def require_columns(columns: list[str], schema: StructType, source: str) -> None:
    """Raise ValueError if a declared column is missing, so it is not read as nulls and written downstream."""
    present = {name.lower() for name in columns}
    missing = [name for name in schema.names if name not in present]
    if missing:
        raise ValueError(f"{source} lacks the columns {', '.join(missing)}")


def read_checked(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, validating that the declared columns exist and preserving any extra columns."""
    actual_schema = spark.read.parquet(path).schema
    require_columns(actual_schema.names, schema, path)
    extra_fields = [
        field for field in actual_schema if field.name.lower() not in schema.names
    ]
    return mark_stored(
        spark.read.schema(StructType([*schema, *extra_fields])).parquet(path)
    )


def repartition_for_parallelism(
    df: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition an input that has too few splits to use all cores. Larger inputs are not shuffled.

    A stream has no known size, so pass a batch DataFrame over the same files as ``sized_like``.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = input_bytes(sized_like or df)
    return (
        df.repartition(cores)
        if _MIN_REPARTITION_BYTES < size_bytes < cores * _SPLIT_BYTES
        else df
    )


@dataclass(frozen=True)
class Dataset:
    """A folder that holds each input table as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return mark_stored(self.spark.read.schema(schema).parquet(self.path(table)))

    @property
    def raw_acks(self) -> DataFrame:
        return self._read("raw_acks", schemas.RAW_ACKS)

    @property
    def payloads(self) -> DataFrame:
        """`raw_acks`, repartitioned as needed for jobs that decode every record."""
        return repartition_for_parallelism(self.raw_acks)

    @property
    def sync_log(self) -> DataFrame:
        return self._read("sync_log", schemas.SYNC_LOG)

    @property
    def machines(self) -> DataFrame:
        return self._read("machines", schemas.MACHINES)

    @property
    def committed_offsets(self) -> DataFrame:
        return self._read("committed_offsets", schemas.COMMITTED_OFFSETS)

    @property
    def terminal_times(self) -> DataFrame:
        return self._read("terminal_times", schemas.TERMINAL_TIMES)

    @property
    def readings(self) -> DataFrame:
        """`terminal_times`, repartitioned as needed for jobs that parse every row."""
        return repartition_for_parallelism(self.terminal_times)

    @property
    def structure_zones(self) -> DataFrame:
        return self._read("structure_zones", schemas.STRUCTURE_ZONES)
