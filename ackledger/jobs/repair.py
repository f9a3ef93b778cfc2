"""Recover request ids from quarantined payloads so that their requests can still be acknowledged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    min_by,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    try_element_at,
    when,
)

from ackledger.functions.payloads import parse_json_fields
from ackledger.operators.decode import MISSING_REQ_ID, POSITION_COLUMNS
from ackledger.operators.requests import (
    ACKED_LOCK,
    NO_LOG_ROW,
    REQUEST_COLUMNS,
    deduplicate_requests,
    with_outcome,
)
from ackledger.operators.skew import skew_aware_join
from ackledger.operators.updates import log_changes
from ackledger.storage.database import DatabaseTable
from ackledger.storage.scratch import stage
from ackledger.storage.tables import KeyedTable

UNRECOVERABLE = "unrecoverable"
ACKED_WITHOUT_LOCK = "acked_without_lock"

# Matches a complete id: a single- or double-quoted string, or a delimited number. Truncated ids are never recovered.
_ID = r"""("(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'|-?\d++(?=[\s,}\]]))"""
_ID_AFTER_KEY = rf"""(?i)\breq_?id["']?\s*+:\s*+(?:\[\s*+|\{{\s*+"id"\s*+:\s*+)?{_ID}"""
_ID_IN_PLAIN_TEXT = rf"\A\s*+\w++\s++{_ID}"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_MAX_NESTING_DEPTH = 4


def repair_quarantine(
    rejected_df: DataFrame, log_table: KeyedTable | DatabaseTable
) -> DataFrame:
    """Acknowledge the requests referenced by rejected records, and return one report row per record.

    Each row has the record's ``defect``, the recovered ``req_id`` and the ``outcome`` of replaying it. If a
    payload contains several ids, only the first one present in the log is used, with top-level ids taking
    precedence over nested ones. Lock flags are not updated, since a newer ack may have set them in the meantime.
    """
    text = make_valid_utf8(col("payload").cast("string"))
    searches = [
        (_strip_nested_objects(text), _ID_AFTER_KEY),
        (text, _ID_AFTER_KEY),
        (text, _ID_IN_PLAIN_TEXT),
    ]
    id_tokens = concat(
        *[
            regexp_extract_all(search_text, lit(pattern), 1)
            for search_text, pattern in searches
        ]
    )
    record_columns = (*POSITION_COLUMNS, "reject_reason", "defect")
    candidates_df = stage(
        rejected_df.withColumn("defect", _classify_defect(text))
        .select(
            *record_columns,
            posexplode_outer(transform(id_tokens, _unquote)).alias("choice", "req_id"),
        )
        .distinct()
    )
    ids_df = candidates_df.select("req_id").where(col("req_id").isNotNull()).distinct()
    requests_df = deduplicate_requests(
        log_table.rows_for(
            ids_df.withColumnRenamed("req_id", "sync_id"), REQUEST_COLUMNS
        )
    )
    outcomes_df = stage(
        with_outcome(ids_df, requests_df).select("req_id", "outcome", "duration")
    )

    outcome = when(col("outcome") == ACKED_LOCK, ACKED_WITHOUT_LOCK).otherwise(
        col("outcome")
    )
    repair_result = struct(
        "req_id", coalesce(outcome, lit(UNRECOVERABLE)).alias("outcome"), "duration"
    )
    report_df = stage(
        skew_aware_join(candidates_df, outcomes_df, ["req_id"])
        .groupBy(*record_columns)
        .agg(
            min_by(repair_result, struct(col("outcome") == NO_LOG_ROW, "choice")).alias(
                "verdict"
            )
        )
        .select(*record_columns, "verdict.*")
    )
    log_table.update(
        log_changes(
            outcomes_df.join(
                report_df.select("req_id").distinct(), "req_id", "left_semi"
            )
        )
    )
    return report_df


def _strip_nested_objects(text: Column) -> Column:
    """Remove complete JSON objects nested inside the outermost object."""
    nested_pattern = "(?!)"
    for _ in range(_MAX_NESTING_DEPTH):
        nested_pattern = rf'\{{(?:{_STRING}|[^{{}}"]++|{nested_pattern})*+\}}'
    return regexp_replace(
        text, rf'(?s)({_STRING}|".*+)|(?<=[:,\[])\s*+{nested_pattern}', "$1"
    )


def _unquote(token: Column) -> Column:
    json_value = regexp_replace(token, r"(?s)\A'(.*)'\z", '"$1"')
    return try_element_at(
        parse_json_fields(concat(lit('{"id":'), json_value, lit("}"))), lit("id")
    )


def _classify_defect(text: Column) -> Column:
    return (
        when(coalesce(text, lit("")).rlike(r"\A\s*+(null)?\s*+\z"), "empty")
        .when(col("reject_reason") == MISSING_REQ_ID, "misplaced_id")
        .when(~is_valid_utf8(col("payload").cast("string")), "bad_encoding")
        .when(parse_json_fields(text).isNotNull(), "wrong_type")
        .when(~text.rlike(r"\A\s*+\{"), "not_an_object")
        .when(~text.rlike(r"\}\s*+\z"), "cut_off")
        .otherwise("bad_syntax")
    )
