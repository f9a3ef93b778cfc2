"""Queries on devices, sites and licenses."""

from pyspark.sql import DataFrame, SparkSession

from ackledger.operators.decode import valid_records, validate
from ackledger.plans.common import ReconciliationInputs
from ackledger.reports import devices


def noisiest_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten devices per day by number of rejected and duplicate records."""
    return devices.noisiest_devices(
        validate(ReconciliationInputs(spark, data_dir).payloads)
    )


def local_day_ack_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted acks and active devices per site and local calendar day."""
    inputs = ReconciliationInputs(spark, data_dir)
    return devices.local_day_report(
        inputs.accepted("structure_id", "source_id"), inputs.structure_zones
    )


def license_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of licenses and expiry dates reported by each device."""
    acks = valid_records(
        ReconciliationInputs(spark, data_dir).payloads,
        "source_id",
        "license_id",
        "expiry_date",
    )
    return devices.license_periods(acks)


def expired_license_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices that continued to ack requests with an expired license."""
    return devices.expired_license_use(
        ReconciliationInputs(spark, data_dir).accepted(
            "source_id", "license_id", "expiry_date"
        )
    )


def license_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of devices linked by shared or transferred licenses."""
    return devices.license_sharing_groups(
        ReconciliationInputs(spark, data_dir).acks("source_id", "license_id")
    )
