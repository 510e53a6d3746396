"""Every query that plain SQL can state is compared with DuckDB, and all cope with empty tables."""

import importlib
import inspect
import pkgutil

from statloom import plans
from statloom.concurrency import run_concurrently
from statloom.plans.plain_sql import list_statement_names
from tests.helpers import assert_same_rows, get_physical_plan, run_sql


def discover_queries():
    """The functions in the jobs' packages that turn a session and a folder into a table."""
    for _, module_name, _ in pkgutil.walk_packages(
        plans.__path__, f"{plans.__name__}."
    ):
        module = importlib.import_module(module_name)
        for _, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            required = [p.name for p in parameters if p.default is p.empty]
            if function.__module__ == module_name and required == ["spark", "folder"]:
                yield function


QUERIES = list(discover_queries())


def run_checks_in_parallel(spark, queries, check):
    """Run the checks side by side, which is much faster on small tables, and name a failing one."""

    def named_check(query):
        try:
            check(query)
        except Exception as error:
            error.add_note(f"in the query {query.__name__}")
            raise

    assert queries
    run_concurrently(spark, named_check, queries)


def compare_with_sql(spark, folder):
    def check(query):
        result = query(spark, folder)
        assert_same_rows(
            result.toArrow(), run_sql(folder, f"SELECT * FROM {query.__name__}")
        )
        for slow_operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
            assert slow_operator not in get_physical_plan(result)

    run_checks_in_parallel(
        spark, [q for q in QUERIES if q.__name__ in list_statement_names()], check
    )


def test_queries_equal_their_sql(spark, folder):
    compare_with_sql(spark, folder)


def test_queries_equal_their_sql_on_the_paths_for_huge_tables(
    spark, dirty, as_if_large
):
    compare_with_sql(spark, dirty)
