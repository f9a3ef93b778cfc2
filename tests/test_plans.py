"""Test physical plan properties that cannot be verified from query results alone."""

import re

import pytest

from ackledger.plans import catalog


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain_query(name: str) -> str:
        catalog()[name](spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def extract_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    ["ack_decode", "acknowledged_requests", "request_trace_sample", "license_history"],
)
def test_payloads_are_decoded_once_without_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert plan.count("split(regexp_replace(") == 1
    assert not [
        operator
        for operator in extract_plan_operators(plan)
        if re.search("Python|Arrow|Pandas", operator)
    ]


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert "payload" not in plan_of("offset_gaps")
    assert "msg_key" not in plan_of("ack_dedup")
    plan = plan_of("sync_log_one_per_id")
    assert "PushedFilters: [IsNotNull(sync_id)]" in plan
    assert "duration" not in plan


def test_chained_window_operators_share_one_shuffle(plan_of):
    operators = extract_plan_operators(plan_of("lock_history"))
    assert operators.count("Window") > 1
    assert "Exchange" not in operators[operators.index("Window") :]


@pytest.mark.parametrize(
    "name",
    [
        "ack_duplicates",
        "consumer_lag",
        "request_backlog_hourly",
        "open_window_peaks",
        "requests_while_locked",
    ],
)
def test_range_and_calendar_reports_avoid_cross_joins_and_global_windows(
    plan_of, hot_routes, name
):
    plan = plan_of(name).split("===== Subqueries")[0]
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        extract_plan_operators(plan)
    )
    assert "SinglePartition" not in plan
