"""Check that every query with reference SQL returns exactly the same result as that SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from batchstar.registry import QUERIES
from batchstar.sql_twins import has_reference_sql
from tests.support import as_on_a_cluster, assert_matches_reference_sql, write_tables

QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if has_reference_sql(name)]


@contextmanager
def refusing_unscalable_plans(spark):
    """Fail any write, checkpoint or collect whose plan contains a cross join or Python UDF."""

    def with_plan_check(action):
        def wrapper(df, *args):
            plan = df._jdf.queryExecution().sparkPlan().toString()
            for operator in (
                "CartesianProduct",
                "BroadcastNestedLoopJoin",
                "EvalPython",
            ):
                assert operator not in plan
            return action(df, *args)

        return wrapper

    dataframe_cls = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "toArrow"):
            patch.setattr(
                dataframe_cls, name, with_plan_check(getattr(dataframe_cls, name))
            )
        patch.setattr(
            dataframe_cls, "write", property(with_plan_check(dataframe_cls.write.fget))
        )
        yield


def test_plan_check_detects_intermediate_cross_join(spark):
    with refusing_unscalable_plans(spark), pytest.raises(AssertionError):
        spark.range(2).crossJoin(spark.range(2)).checkpoint()


def run_selected(request, spark, data_dir):
    """Run the queries for a class's selected tests concurrently.

    On small inputs, each query needs only one core. Return one future per query, so that a
    failing query raises its error in its own test.
    """

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    query_names = {test.callspec.params["name"] for test in selected_tests}
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in QUERIES
            if name in query_names
        }


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
class TestOnSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def runs(cls, request, spark, sample_dir):
        with refusing_unscalable_plans(spark):
            return run_selected(request, spark, sample_dir)

    def test_matches_reference_sql_with_scalable_plans(self, runs, sample_dir, name):
        assert_matches_reference_sql(runs[name].result(), name, sample_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
class TestOnAwkwardTablesSplitAsOnACluster:
    @pytest.fixture(scope="class")
    @classmethod
    def runs(cls, request, spark, awkward_dir):
        with as_on_a_cluster(spark):
            return run_selected(request, spark, awkward_dir)

    def test_matches_reference_sql(self, runs, awkward_dir, name):
        assert_matches_reference_sql(runs[name].result(), name, awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def empty_dir(cls, tmp_path_factory):
        return write_tables(tmp_path_factory.mktemp("empty"), {})

    @pytest.fixture(scope="class")
    @classmethod
    def runs(cls, request, spark, empty_dir):
        return run_selected(request, spark, empty_dir)

    def test_matches_reference_sql_or_returns_no_rows(self, runs, empty_dir, name):
        result = runs[name].result()
        if has_reference_sql(name):
            assert_matches_reference_sql(result, name, empty_dir)
        else:
            assert result.num_rows == 0
