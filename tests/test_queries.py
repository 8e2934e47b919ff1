"""Compare each query expressible in SQL with its reference SQL, on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests import awkward
from tests.helpers import assert_matches_sql, cluster_conditions
from tillsight import queries
from tillsight.errors import InsufficientHistoryError

QUERIES = queries.get_queries_by_name()


def get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), name.upper(), None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    awkward.write_tables(output_dir, empty=True)
    return str(output_dir)


class ConcurrentQueryRunner:
    """Run the selected queries concurrently, since Spark overhead dominates on small data."""

    @pytest.fixture(scope="class")
    @classmethod
    def conditions(cls):
        return nullcontext()

    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, request, spark, data_dir, conditions):
        def check_query(name):
            assert_matches_sql(
                QUERIES[name](spark, data_dir), data_dir, get_reference_sql(name)
            )

        selected_tests = [item for item in request.session.items if item.cls is cls]
        query_names = [item.callspec.params["name"] for item in selected_tests]
        with conditions, ThreadPoolExecutor(max_workers=4) as pool:
            yield {name: pool.submit(check_query, name) for name in query_names}

    def test_result_equals_sql(self, outcomes, name):
        outcomes[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
class TestSampleData(ConcurrentQueryRunner):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, sample_dir):
        return sample_dir


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
class TestAwkwardDataInManyPartitions(ConcurrentQueryRunner):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, awkward_dir):
        return awkward_dir

    @pytest.fixture(scope="class")
    @classmethod
    def conditions(cls, spark):
        return cluster_conditions(spark)


@pytest.mark.parametrize(
    "name",
    [
        "cleaning_audit",
        "null_rates",
        "revenue_reconciliation",
        "shop_onboarding",
        "pareto_cutoff",
        "snapshot_calendar",
        "scoring_frame",
        "daily_churn_curve",
        "revenue_at_risk",
        "segment_migration",
        "call_list_export",
        "order_concentration",
        "upsert_daily_series",
        "call_list_history",
    ],
)
class TestEmptyTables(ConcurrentQueryRunner):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, empty_dir):
        return empty_dir


def test_training_panel_raises_on_empty_tables(spark, empty_dir):
    with pytest.raises(InsufficientHistoryError, match="no training cutoff"):
        QUERIES["training_panel"](spark, empty_dir)
