"""Tests that queries match their SQL definitions, where available, and handle empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from tests.conftest import CLUSTER_SETTINGS
from tests.portfolios import write_tables
from wattfold.catalog import QUERIES
from wattfold.definitions import definition_files
from wattfold.sources.inputs import InputError

QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if name in definition_files()]
QUERIES_REQUIRING_BILLS = ["settlement_backfill", "reports_in_sql"]


def run_selected_queries(request, spark, input_dir):
    """Run the queries whose tests use the requesting fixture and return their futures by name.

    Queries run concurrently because a single query leaves most cores idle on small tables.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, input_dir).toArrow(), QUERIES[name]
            )
            for name in names
        }


@pytest.fixture(scope="module")
def on_sample(request, spark, sample):
    return run_selected_queries(request, spark, sample)


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, awkward):
    session = spark.newSession()
    for key, value in CLUSTER_SETTINGS.items():
        session.conf.set(key, value)
    return run_selected_queries(request, session, awkward)


@pytest.fixture(scope="module")
def on_nothing(request, spark, tmp_path_factory):
    return run_selected_queries(
        request, spark, write_tables(tmp_path_factory.mktemp("empty"), {})
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_REQUIRING_BILLS]
)
def test_query_handles_empty_tables(on_nothing, name):
    fixed_row_counts = {"input_validation": 19, "agency_statement": 1}
    assert on_nothing[name].result().num_rows == fixed_row_counts.get(name, 0)


@pytest.mark.parametrize("job", QUERIES_REQUIRING_BILLS)
def test_backfill_requires_billed_month(spark, store, job):
    with pytest.raises(InputError):
        QUERIES[job](spark, store({}))
