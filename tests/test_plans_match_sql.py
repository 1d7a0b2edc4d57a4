"""Check that every plan with reference SQL returns the same result as that SQL in DuckDB."""

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from railhouse.plans.index import PLANS
from tests.support import assert_matches_sql, cases_in_background, get_physical_plan


def _assert_scalable(rows: DataFrame) -> None:
    physical_plan = get_physical_plan(rows)
    for slow_operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert slow_operator not in physical_plan


def _get_plan_checked_writer(rows: DataFrame) -> DataFrameWriter:
    """Check the DataFrame's physical plan for slow operators and return its writer.

    A job returns only the data it reads back, so its write plans must be checked separately.
    """
    _assert_scalable(rows)
    return DataFrameWriter(rows)


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir):
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir}

    def check_plan(name, tables):
        result_df = PLANS[name].run(spark.newSession(), data_dirs[tables])
        assert_matches_sql(result_df, PLANS[name].sql, data_dirs[tables])
        _assert_scalable(result_df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(spark.range(0)), "write", property(_get_plan_checked_writer))
        with cases_in_background(
            request, test_plan_matches_its_statement, check_plan
        ) as futures:
            yield futures


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", [name for name, plan in PLANS.items() if plan.sql])
def test_plan_matches_its_statement(request, comparisons, name, tables):
    comparisons[request.node.nodeid].result()
