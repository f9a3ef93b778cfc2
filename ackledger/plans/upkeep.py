"""Sync log maintenance: validation, inference of missing machine ids, and retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode_outer

from ackledger.jobs.retention import LogRetention
from ackledger.jobs.validate_log import validate_log
from ackledger.operators.requests import first_log_rows
from ackledger.plans.common import ReconciliationInputs, resolve_output_folder
from ackledger.reports import placement
from ackledger.storage.scratch import stage
from ackledger.storage.tables import SnapshotTable


def sync_log_validate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the log into valid and quarantined rows. Return each once per failed check, or with a null ``fault``."""
    inputs = ReconciliationInputs(spark, data_dir)
    result = validate_log(
        spark,
        inputs.path("sync_log"),
        inputs.path("machines"),
        resolve_output_folder(spark, output),
    )
    rows = result.quarantine.read().unionByName(
        result.sound.read(), allowMissingColumns=True
    )
    return rows.select(
        "sync_id", "machine_id", "cdt", "udt", explode_outer("faults").alias("fault")
    )


def sync_log_retention(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive acknowledged requests that have been inactive for a week, and return both archived and live rows."""
    inputs = ReconciliationInputs(spark, data_dir)
    retention = LogRetention(spark, resolve_output_folder(spark, output))
    retention.run(inputs.path("raw_acks"), inputs.path("sync_log"))
    rows = retention.history().unionByName(
        retention.live.read(), allowMissingColumns=True
    )
    return rows.select(
        "sync_id", "machine_id", "cdt", "status", "duration", "history_date"
    )


def request_machine_recovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer missing machine ids from the devices that acknowledged the requests.

    Lock requests without a machine id would target machine 0. Also writes the ``device_machines`` table.
    """
    inputs = ReconciliationInputs(spark, data_dir)
    first_acks = stage(placement.first_acks_per_device(inputs.acks("source_id")))
    requests = stage(first_log_rows(inputs.sync_log))
    mapping_table = SnapshotTable(
        spark, f"{resolve_output_folder(spark, output)}/device_machines"
    )
    mapping_table.replace(placement.device_machines(first_acks, requests))
    return placement.infer_missing_machines(requests, first_acks, mapping_table.read())
