"""Check that each query with reference SQL matches it on the shared, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hoopcast.queries.catalog import all_queries, get_reference_sql
from hoopcast.session import session_settings
from tests.comparison import assert_same_rows, run_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module", params=["data_dir", "odd_dir", "empty_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, request, tables):
    """Yield futures for the selected queries. They run concurrently because queries on small tables mostly wait."""
    selected_items = (
        item
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    )
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_items)
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, tables).toArrow(), QUERIES_WITH_SQL[name]
            )
            for name in query_names
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_sql(results, tables, name):
    assert_same_rows(
        results[name].result(),
        run_sql(tables, get_reference_sql(QUERIES_WITH_SQL[name])),
    )


@pytest.mark.parametrize(
    "name",
    [
        "read_games",
        "upsert_games",
        "prediction_histogram",
        "predict_matchups_neural",
        "grade_submissions",
    ],
)
def test_query_matches_sql_with_auto_broadcast_and_ansi_disabled(spark, odd_dir, name):
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.ansi.enabled": "false",
        },
    ):
        result = QUERIES_WITH_SQL[name](spark, odd_dir).toArrow()
    assert_same_rows(
        result, run_sql(odd_dir, get_reference_sql(QUERIES_WITH_SQL[name]))
    )
