"""Consistency checks across the acks, the sync log and the machines table."""

from pyspark.sql import DataFrame, SparkSession

from ackledger.operators.positions import arrival_span
from ackledger.plans.common import ReconciliationInputs
from ackledger.reports import audits


def orphan_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan acks whose id differs from a logged id only in padding or case, a sign of faulty firmware."""
    inputs = ReconciliationInputs(spark, data_dir)
    return audits.orphan_near_matches(inputs.acks(), inputs.sync_log)


def unbacked_acknowledgements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests marked as acknowledged with no matching ack, a sign of data loss or another writer."""
    inputs = ReconciliationInputs(spark, data_dir)
    return audits.unbacked_acknowledgements(
        inputs.acks(), inputs.sync_log, arrival_span(inputs.raw_acks)
    )


def machine_site_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find machines that ack from a site other than their registered one, which may need correcting."""
    inputs = ReconciliationInputs(spark, data_dir)
    return audits.site_mismatches(
        inputs.accepted("structure_id"), inputs.requests(), inputs.machines
    )
