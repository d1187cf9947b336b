"""Check that every built-in query with a reference SQL statement returns exactly the same result as that SQL."""

import inspect
import re
from functools import partial

import pytest

from tallystar.queries import all_queries
from tallystar.session import run_concurrently
from tests.builders import write_folder
from tests.compare import assert_matches_sql
from tests.plans import plans_run

QUERIES = all_queries()
SQL_BY_QUERY = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
WITH_SQL = [name for name, sql in SQL_BY_QUERY.items() if sql]


@pytest.fixture(scope="module")
def no_sales_folder(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("no_sales"))


@pytest.fixture(scope="module")
def sessions(spark, data_dir, awkward_folder, no_sales_folder):
    """Create one session per dataset so that a query can be checked against all datasets concurrently."""
    return {
        folder: spark.newSession()
        for folder in (str(data_dir / "sf0.001"), awkward_folder, no_sales_folder)
    }


@pytest.fixture
def with_sound_plans(spark):
    """Fail on Python UDFs and Cartesian or nested loop joins in any plan, including a job's writes and checks."""
    with plans_run(spark) as plans:
        yield
    assert plans and not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoop", "".join(plans)
    )


def check(name: str, session, folder: str) -> None:
    assert_matches_sql(QUERIES[name](session, folder), SQL_BY_QUERY[name], folder)


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql_on_sample_edge_case_and_empty_data(
    spark, sessions, with_sound_plans, name
):
    run_concurrently(
        spark,
        *[
            partial(check, name, session, folder)
            for folder, session in sessions.items()
        ],
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in WITH_SQL])
def test_query_without_reference_sql_returns_no_rows_on_empty_sales(
    spark, no_sales_folder, with_sound_plans, name
):
    assert QUERIES[name](spark, no_sales_folder).collect() == []


@pytest.mark.parametrize(
    "name",
    [
        "sales_view",
        "slice_sales",
        "measure_totals",
        "calendar_yoy",
        "customer_ranking",
        "revenue_concentration",
        "cross_region_sales",
        "check_references",
        "check_keys",
        "restatement_impact",
        "incremental_extract_refresh",
        "fact_upsert",
        "fact_version_history",
        "star_enforce_references",
        "reconcile_totals",
        "duplicate_bookings",
        "feed_quarantine",
        "weighted_assign",
        "assign_member",
        "assign_ranges",
        "mix_calibration",
    ],
)
def test_query_matches_sql_with_broadcast_disabled(
    spark, awkward_folder, as_if_large, name
):
    check(name, spark, awkward_folder)
