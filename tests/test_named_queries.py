"""Compare named queries with their reference SQL on sample tables, edge-case rows and empty tables."""

import pytest

from mastwatch.plans.index import named_queries, load_query_sql
from mastwatch.sources.catalog import SCHEMAS
from tests.support import assert_same_rows, data_dir, explain_plan, run_sql, write_part

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if load_query_sql(query)]
# Only these queries may call Python in their final plan, and only through Arrow batches.
QUERIES_WITH_PYTHON = {"kpi_correlation"}


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_part(folder, name, [])
    return str(folder)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, name):
    result = QUERIES[name](spark, data_dir("sf0.01"))
    plan = explain_plan(result)
    assert_same_rows(result, run_sql(load_query_sql(QUERIES[name]), data_dir("sf0.01")))
    assert (
        "CartesianProduct" not in plan
        and "NestedLoop" not in plan
        and "BatchEvalPython" not in plan
    )
    assert name in QUERIES_WITH_PYTHON or not any(
        keyword in plan for keyword in ("Python", "Pandas", "InArrow")
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_hot_keys_split(
    spark, as_if_huge, odd_folder, name
):
    expected = run_sql(load_query_sql(QUERIES[name]), odd_folder)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, odd_folder), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_folder, name):
    result = QUERIES[name](spark, empty_folder)
    sql = load_query_sql(QUERIES[name])
    if sql:
        assert_same_rows(result, run_sql(sql, empty_folder))
    else:
        assert result.isEmpty()


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("time_range_filter", "In(date_text, [05-05-2024,"),
        ("bbox_filter", "GreaterThanOrEqual(latitude,35.46067)"),
        ("dashboard_filter", "EqualTo(duplex_mode,FDD)"),
        ("congestion_episodes", "GreaterThanOrEqual(prb_load_dl,80.0)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, name, pushed):
    assert (
        pushed
        in explain_plan(QUERIES[name](spark, data_dir("sf0.001")))
        .partition("PushedFilters")[2]
        .splitlines()[0]
    )


def test_top_five_cells_prunes_unused_columns(spark):
    plan = explain_plan(QUERIES["top_five_cells"](spark, data_dir("sf0.001")))
    read_schemas = {line for line in plan.splitlines() if line.startswith("ReadSchema")}
    assert read_schemas == {"ReadSchema: struct<cell_name:string,prb_load_dl:double>"}


def test_splitting_files_into_lines_does_not_shuffle(spark):
    for name in ("payload_lines", "batch_status", "header_check"):
        assert "Exchange" not in explain_plan(QUERIES[name](spark, data_dir("sf0.001")))
