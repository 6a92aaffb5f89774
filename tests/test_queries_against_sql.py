"""Compare each query's rows and types with the DuckDB statement of the same name, where one exists."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from answermill import queries
from answermill.workspace import session_settings
from tests.support import LARGE_SCALE_CONF, assert_matches_sql


def discover_queries_with_sql():
    modules = [
        module.name
        for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    ]
    for module in modules:
        if f"{module}_sql" in modules:
            statements = vars(importlib.import_module(f"{module}_sql"))
            for name, query in inspect.getmembers(
                importlib.import_module(module), inspect.isfunction
            ):
                if query.__module__ == module and name.upper() in statements:
                    yield pytest.param(query, statements[name.upper()], id=name)


@pytest.fixture(scope="module")
def snapshots(sample_snapshot, odd_snapshot):
    return {"sample": sample_snapshot, "odd": odd_snapshot}


@pytest.fixture(scope="module")
def results(request, spark, snapshots):
    """Submit the selected cases to a thread pool up front, because one small job leaves most cores idle."""

    def run_query(query, snapshot_name):
        session = spark.newSession()
        with session_settings(
            session, LARGE_SCALE_CONF if snapshot_name == "odd" else {}
        ):
            return query(session, snapshots[snapshot_name]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["name"]): pool.submit(
            run_query, case["query"], case["name"]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "statement"), list(discover_queries_with_sql()))
@pytest.mark.parametrize("name", ["sample", "odd"])
def test_query_matches_reference_sql(results, snapshots, name, query, statement):
    assert_matches_sql(results[query, name].result(), snapshots[name], statement)
