"""Compare every query that has an exact expected result against its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from ackledger.plans import catalog
from ackledger.plans.statements import has_statement
from ackledger.session import session_settings
from tests.support import FORCE_SKEW_SETTINGS, assert_same_rows, run_sql_statement

EXACT_QUERIES = [name for name in catalog() if has_statement(name)]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, awkward_dir):
    """Run the selected comparisons in a thread pool, since a single small query leaves most cores idle."""
    datasets = {
        "sample": (str(data_root / "sf0.01"), {}),
        "awkward": (awkward_dir, FORCE_SKEW_SETTINGS),
    }

    def compare(name: str, tables: str) -> None:
        data_dir, settings = datasets[tables]
        expected = run_sql_statement(name, data_dir)
        assert expected.num_rows > 0
        session = spark.newSession()
        with session_settings(session, settings):
            assert_same_rows(catalog()[name](session, data_dir), expected)

    # Streaming queries need the Py4J callback server. Start it up front because its startup is not thread-safe.
    ensure_callback_server_started(spark.sparkContext._gateway)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERIES)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
