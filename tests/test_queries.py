"""Compare each query with its reference SQL, where one exists, on sample data and a small edge-case dataset."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.compare import assert_matches_sql
from tests.odd_shop import generate_edge_case_tables
from tests.shops import write_shop
from tradeloom.cli import QUERY_PACKAGES, package_queries

QUERIES_WITH_SQL = {
    name: (package, query, sql)
    for package in QUERY_PACKAGES
    if find_spec(f"tradeloom.{package}.sql")
    for name, query in package_queries(package).items()
    if (sql := getattr(import_module(f"tradeloom.{package}.sql"), name.upper(), None))
}

# Edge cases for the other packages are covered in their own test modules.
EDGE_CASE_PACKAGES = ("plans", "audits", "reports", "streaming")

CASES = [
    *((name, "sample") for name in QUERIES_WITH_SQL),
    *(
        (name, "odd")
        for name, (package, _, _) in QUERIES_WITH_SQL.items()
        if package in EDGE_CASE_PACKAGES
    ),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, medium_data, tmp_path_factory):
    """Run the selected cases concurrently, since a single query on a small dataset leaves most cores idle."""
    sources = {
        "sample": medium_data,
        "odd": write_shop(
            tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=2)
        ),
    }

    def compare(name, source):
        _, query, sql = QUERIES_WITH_SQL[name]
        assert_matches_sql(query(spark, sources[source]), sql, sources[source])

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
